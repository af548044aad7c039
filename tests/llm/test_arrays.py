"""Test the array helpers on sliced batches, which tasks receive for all but the smallest tables."""

import pyarrow as pa

from tillhouse.llm.arrays import bounded_batches, flatten, split_words, unflatten

TEXTS = [b"One two", b"", b"three  Four\nfive", b" ", b"six", b"seven eight"] * 3


def test_array_helpers_respect_batch_slice_boundaries():
    slices = [
        batch["text"]
        for batch in bounded_batches([pa.record_batch({"text": TEXTS})], size=20)
    ]
    assert len(slices) > 3
    assert [
        text for chunk in slices for text in unflatten(*flatten(chunk)).to_pylist()
    ] == TEXTS
    assert unflatten(*flatten(pa.chunked_array(slices))).to_pylist() == TEXTS
    assert [
        word for chunk in slices for word in split_words(chunk)[0].to_pylist()
    ] == b" ".join(TEXTS).lower().split()
