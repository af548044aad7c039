"""Inject a failure at a chosen point in a job to simulate a crash."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Raise just before (or ``after``) the given ``call`` of a method, and assert that the block fails with that error."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
