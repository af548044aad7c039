"""Spark session configuration for the jobs, and a helper for running independent writes concurrently."""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid reshuffling data partitioned by receipt when joining on receipt and product.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Feeds compress about 10x; base broadcast decisions on their in-memory size rather than their size on disk.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Use smaller input partitions for the same reason: a task may have to aggregate everything it reads.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffle data expands to over 10x its compressed size once it is joined and aggregated in a task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join when every partition of one side is this small, to avoid sorting wide fact rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Skip the pre-write sort when a task writes only a few partitions, such as the twelve periods in one pass.
    "spark.sql.maxConcurrentOutputFileWriters": "13",
}

_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the last partition count set by this library, to distinguish it from one set by the deployment.
_DERIVED_PARTITIONS_SETTING = "spark.tillhouse.derivedPartitions"

TASK_BYTES_SETTING = "spark.tillhouse.maxTaskBytes"
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Per session: the number of active ``bounded_tasks`` contexts, and a stack that restores settings after the last exits.
_active_context_counts: Counter[SparkSession] = Counter()
_task_size_overrides: dict[SparkSession, ExitStack] = {}
_task_size_lock = threading.Lock()


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SESSION_DEFAULTS
) -> None:
    """Apply ``defaults`` to the session without overriding settings that are already configured."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the initial shuffle partition count to ``min_partitions``, unless the deployment set it explicitly.

    Adaptive query execution coalesces small partitions, but uniformly large ones would keep growing with the input.
    """
    current = spark.conf.get(_PARTITIONS_SETTING, None)
    is_library_managed = current in (
        None,
        spark.conf.get(_DERIVED_PARTITIONS_SETTING, None),
    )
    if is_library_managed and min_partitions > int(
        current or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        for key in (_PARTITIONS_SETTING, _DERIVED_PARTITIONS_SETTING):
            spark.conf.set(key, str(min_partitions))


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input and shuffle partition size settings at ``TASK_BYTES_SETTING`` (default 16 MB).

    Sizes that suit other workloads are too large for building facts: Spark sorts for every join, and a task holds
    about 20x its input size in memory. Settings already below the cap are unchanged. Contexts may overlap, since
    loads run concurrently.
    """
    max_bytes = _parse_bytes(spark.conf.get(TASK_BYTES_SETTING, "16m"))
    try:
        with _task_size_lock:
            _active_context_counts[spark] += 1
            overrides = _task_size_overrides.setdefault(spark, ExitStack())
            for key in _TASK_SIZE_SETTINGS:
                if _parse_bytes(spark.conf.get(key)) > max_bytes:
                    overrides.enter_context(
                        temporary_setting(spark, key, str(max_bytes))
                    )
        yield
    finally:
        with _task_size_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _task_size_overrides.pop(spark).close()


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``65536``, ``64k`` or ``64KB``, into a number of bytes."""
    if not (match := re.fullmatch(r"(\d+)(?:([kmgtp])i?)?b?", size.strip().lower())):
        raise ValueError(f"{size!r} is not a size such as 16m")
    return int(match[1]) * 1024 ** "bkmgtp".index(match[2] or "b")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
