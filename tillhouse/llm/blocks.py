"""Partition documents into blocks of bounded size and compute corpus-wide counts for each block's keys.

A corpus has about one n-gram, shingle or anchor per word, too many to shuffle as individual rows. Each block
therefore pre-aggregates its keys and emits one row, a *cell*, per hash range (shard). Spark groups the cells by
shard, where they are summed into that partition of the count table and joined to it. Totals are returned in key
order, so keys are shuffled only once. A block emits each key once regardless of frequency, which avoids skew.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, find_runs
from tillhouse.llm.corpus import select_binary_text

BLOCK_BYTES = 4 << 20
CELLS_SCHEMA = "block long, shard long, keys binary, counts binary"
TOTALS_SCHEMA = "block long, shard long, totals binary"

# Maximum cells per group. With more blocks than this, counts are summed by tree aggregation.
_FAN_IN = 4096
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 128 << 10


@dataclass(frozen=True)
class Blocks:
    """Rows of ``block``, ``doc_id`` and binary ``text``, grouped into ``count`` blocks."""

    groups: GroupedData
    count: int


def partition_into_blocks(
    documents_df: DataFrame, *extra_columns: Column, block_bytes: int = BLOCK_BYTES
) -> Blocks:
    """Hash-partition documents by id and text, so that blocks are deterministic when recomputed.

    Each block holds about ``block_bytes`` of whole texts. Hashing the id spreads duplicate texts across blocks.
    """
    texts_df = select_binary_text(documents_df, *extra_columns)
    total_bytes = (
        texts_df.agg(F.sum(F.length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    target_parallelism = min(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _MIN_BLOCK_BYTES,
    )
    num_blocks = max(1, ceil(total_bytes / block_bytes), target_parallelism)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    return Blocks(texts_df.withColumn("block", block).groupBy("block"), num_blocks)


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that zero bytes compress well."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress_integers(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    return np.column_stack(planes).view(f"<u{compressed[0]}").ravel().astype(np.uint64)


def build_cells(
    block: int, keys: np.ndarray, counts: np.ndarray, num_blocks: int
) -> pa.Table:
    """Build one block's ``CELLS_SCHEMA`` rows. ``keys`` must be distinct 64-bit hashes in ascending order."""
    return _split_into_shards(block, keys, counts, min(num_blocks, _FAN_IN))


def compute_corpus_totals(cells_df: DataFrame, num_blocks: int) -> DataFrame:
    """Return one ``TOTALS_SCHEMA`` row per cell, with each key's count summed across all blocks."""
    return _aggregate_totals(cells_df, num_blocks, min(num_blocks, _FAN_IN))


def read_totals(totals: pa.Table) -> np.ndarray:
    """Decompress one block's totals, in key order."""
    shard_totals = [
        decompress_integers(compressed)
        for compressed in totals.sort_by("shard")["totals"].to_pylist()
    ]
    return np.concatenate([np.empty(0, np.uint64), *shard_totals]).astype(np.int64)


def _aggregate_totals(
    cells_df: DataFrame, num_blocks: int, num_shards: int
) -> DataFrame:
    if num_blocks <= _FAN_IN:
        return cells_df.groupBy("shard").applyInArrow(
            lambda group: _join_to_counts(group), TOTALS_SCHEMA
        )

    # Tree aggregation: each relay sums a subset of blocks, then acts as one block with finer shards at the next level.
    num_relays = ceil(num_blocks / _FAN_IN)
    groups = cells_df.withColumn("relay", F.col("block") % num_relays).groupBy(
        "relay", "shard"
    )

    def aggregate_and_reshard(group: pa.Table) -> pa.Table:
        keys, counts, _ = _count_table(group)
        return _split_into_shards(
            group["relay"][0].as_py(), keys, counts, num_shards * num_relays
        )

    relay_totals = _aggregate_totals(
        groups.applyInArrow(aggregate_and_reshard, CELLS_SCHEMA),
        num_relays,
        num_shards * num_relays,
    )
    relay_totals = relay_totals.withColumn(
        "asked_by", F.expr(f"shard div {num_relays}")
    ).groupBy("block", "asked_by")
    return groups.cogroup(relay_totals).applyInArrow(
        lambda group, totals: _join_to_counts(group, read_totals(totals)), TOTALS_SCHEMA
    )


def _split_into_shards(
    block: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)
    starts, ends = find_runs(shard_ids)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    return pa.table(
        {
            "block": np.full(len(starts), block),
            "shard": shard_ids[starts],
            "keys": pa.array(
                [
                    compress_integers(deltas[start:end])
                    for start, end in zip(starts, ends)
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [
                    compress_integers(counts[start:end])
                    for start, end in zip(starts, ends)
                ],
                pa.binary(),
            ),
        }
    )


def _count_table(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys in ``cells``, their summed counts, and each cell's indices into those keys."""
    cell_keys = [
        np.cumsum(decompress_integers(deltas)) for deltas in cells["keys"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(cell_keys), return_inverse=True)
    counts = np.zeros(len(keys), np.uint64)
    np.add.at(
        counts,
        key_indices,
        np.concatenate(
            [
                decompress_integers(compressed)
                for compressed in cells["counts"].to_pylist()
            ]
        ),
    )
    return (
        keys,
        counts,
        np.split(
            key_indices, lengths_to_offsets([len(part) for part in cell_keys])[1:-1]
        ),
    )


def _join_to_counts(cells: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
    """Look up each cell's key totals, using ``totals`` from a higher aggregation level if given, else local sums."""
    _, counts, cell_indices = _count_table(cells)
    key_totals = counts if totals is None else totals
    return cells.select(["block", "shard"]).append_column(
        "totals",
        pa.array([compress_integers(key_totals[indices]) for indices in cell_indices]),
    )
