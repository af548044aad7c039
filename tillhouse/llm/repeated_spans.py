"""Deduplicate exact substrings across documents using suffix indexes, keeping the earliest document's copy.

A *window* is a fixed-length byte range of one text. Its *anchor* (a minimizer) is the minimum hash over its
substrings of about half that length, so identical windows have the same anchor. Consecutive windows with the same
anchor form a *fragment*. This partitions the corpus into many independent collections of short strings, the input
that the column-wise construction in ``collection_index`` is designed for:

1. Count anchors across the corpus. A fragment whose anchor occurs in no other document cannot be a duplicate.
2. Deduplicate the remaining fragments per block and shuffle them by anchor. Within each collection, deduplicate
   again and index the strings that share an anchor with a different string. Suffixes with a common prefix of at
   least the window length are adjacent in the index, which identifies the earliest document for each window.
3. Shuffle the windows that occur in an earlier document back to their blocks and remove them from the text.

Hashes are only used for partitioning. Duplicates are detected by comparing bytes.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.llm import blocks
from tillhouse.llm.arrays import (
    flatten,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    unflatten,
)
from tillhouse.llm.collection_index import build_index
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import Workspace

_FRAGMENTS_SCHEMA = "collection long, doc_id long, position long, fragment binary"
# A position stores the offset within its block in this many low bits, and the block number in the high bits.
_OFFSET_BITS = 32
_COLLECTIONS_PER_BLOCK = 12
# Hot-key threshold: anchors with more fragments than this are partitioned by window hash to avoid skew.
_CROWDED = 5_000
_HASH_CHUNK_BYTES = 1 << 15
_NO_DOCUMENT = np.iinfo(np.int64).max


def find_repeated_spans(
    documents: DataFrame,
    *,
    length: int = 50,
    whole_characters: bool = False,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Find all bytes covered by a ``length``-byte window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, a ``document`` struct of all input columns except ``text``,
    ``n_bytes``, the maximal removed ``spans`` as (``start``, ``end``) byte offsets, and the remaining bytes in
    ``kept``. With ``whole_characters``, spans are expanded to UTF-8 character boundaries.

    Windows are matched against the original input and never cross documents. Null text is treated as empty.
    Repeats within a document, or between rows with the same id, are not removed. Rows with a null id are excluded
    from matching, so they are left intact and do not affect other rows.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    metadata = F.struct(
        *[quoted(name) for name in documents.columns if name != "text"]
    ).alias("document")
    partitioned = blocks.partition_into_blocks(
        documents, metadata, block_bytes=block_bytes
    )
    block_count = partitioned.count
    skew_threshold = _CROWDED

    cells = partitioned.groups.applyInArrow(
        lambda rows: _anchor_cells(_Block(rows, length), block_count),
        blocks.CELLS_SCHEMA,
    )
    totals = Workspace(documents.sparkSession).store_and_release(
        blocks.compute_corpus_totals(cells, block_count)
    )
    fragments = partitioned.groups.cogroup(totals.groupBy("block")).applyInArrow(
        lambda rows, anchor_totals: _SharedFragments(
            _Block(rows, length), anchor_totals, skew_threshold
        ).table(block_count),
        _FRAGMENTS_SCHEMA,
    )
    repeats = fragments.groupBy("collection").applyInArrow(
        lambda collection: _find_repeated_ranges(collection, length),
        "block long, start long, windows int",
    )
    schema_df = documents.select(
        metadata,
        F.lit(None).cast("long").alias("n_bytes"),
        F.lit(None).cast("array<struct<start: long, end: long>>").alias("spans"),
        F.lit(None).cast("binary").alias("kept"),
    )

    def deduplicate_block(rows: pa.Table, repeats_and_totals: pa.Table) -> pa.Table:
        block = _Block(rows, length)
        shared = _SharedFragments(
            block,
            repeats_and_totals.select(["shard", "totals"]).drop_null(),
            skew_threshold,
        )
        return _remove_spans(
            block,
            shared.repeated_windows(
                repeats_and_totals.select(["start", "windows"]).drop_null()
            ),
            whole_characters,
        )

    spans_df = partitioned.groups.cogroup(
        union_by_name([repeats, totals]).groupBy("block")
    ).applyInArrow(deduplicate_block, schema_df.schema)
    return spans_df.select(F.col("document.doc_id").cast("long").alias("doc_id"), "*")


def remove_repeated_spans(documents: DataFrame, *, length: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, expanded to UTF-8 character boundaries.

    Documents whose entire text is removed are dropped. Those with null or empty input text are kept with empty text.
    """
    spans_df = find_repeated_spans(documents, length=length, whole_characters=True)
    deduplicated_df = spans_df.filter("n_bytes = 0 OR length(kept) > 0").selectExpr(
        "document.*", "string(kept) AS text"
    )
    return deduplicated_df.select(*map(quoted, documents.columns))


class _Fragments(NamedTuple):
    """Parallel arrays of each fragment's start offset in the block, window count, anchor and document row index."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    row: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        return _Fragments(*(values[selector] for values in self))

    def split(self, max_windows: int | np.ndarray) -> Self:
        """Split into fragments of at most ``max_windows`` windows."""
        max_windows = np.broadcast_to(max_windows, self.start.shape)
        n_parts = -(-self.windows // max_windows)
        parent_idx = np.repeat(np.arange(len(n_parts)), n_parts)
        offsets = (
            concat_ranges(np.zeros_like(n_parts), n_parts) * max_windows[parent_idx]
        )
        parts = self.take(parent_idx)
        return parts._replace(
            start=parts.start + offsets,
            windows=np.minimum(parts.windows - offsets, max_windows[parent_idx]),
        )


class _Block:
    """A block's texts concatenated in ``doc_id`` order. The layout is deterministic across passes."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.length = length
        self.ids = self.rows["doc_id"].drop_null().to_numpy()
        self.data, self.offsets = flatten(self.rows["text"])

    def fragments(self) -> _Fragments:
        offsets = self.offsets[: len(self.ids) + 1]
        run_starts, anchors = _anchor_runs(self.data[: offsets[-1]], self.length)
        # Windows that start at or after these offsets would cross into the next document.
        limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([run_starts, offsets, limits]))
        start, n_windows = bounds[:-1], np.diff(bounds)
        start = start[n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        row = np.searchsorted(offsets, start, "right") - 1
        in_bounds = start < limits[row]
        anchor = anchors[np.searchsorted(run_starts, start[in_bounds], "right") - 1]
        max_windows = self.length - _anchor_width(self.length) + 1
        return _Fragments(
            start[in_bounds], n_windows[in_bounds], anchor, row[in_bounds]
        ).split(max_windows)

    def texts(self, fragments: _Fragments) -> pa.Array:
        sizes = fragments.windows + self.length - 1
        max_size = int(sizes.max(initial=1))
        slices = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.data, (0, max_size)), max_size
        )
        return unflatten(
            slices[fragments.start][np.arange(max_size) < sizes[:, None]],
            lengths_to_offsets(sizes),
        )


class _SharedFragments:
    """The fragments of a block whose anchor also occurs in another row.

    Only the first occurrence of each fragment is shuffled to a collection, and the results for its duplicates are
    derived from it. A passage is therefore shuffled once per block, even if it occurs in a third of all documents
    or a million times in one.
    """

    def __init__(self, block: _Block, anchor_totals: pa.Table, skew_threshold: int):
        fragments = block.fragments()
        _, anchor_idx = np.unique(fragments.anchor, return_inverse=True)
        _, pair_idx, pair_counts = np.unique(
            fragments.row << 32 | anchor_idx, return_inverse=True, return_counts=True
        )
        total = blocks.read_totals(anchor_totals)[anchor_idx]
        is_shared = total > pair_counts[pair_idx]

        self._block = block
        self._copies: list[tuple[_Fragments, _Fragments]] = []
        self._usual = self._firsts(
            fragments.take(is_shared & (total <= skew_threshold))
        )
        self._single_windows = self._firsts(
            self._firsts(fragments.take(is_shared & (total > skew_threshold))).split(1)
        )

    def table(self, block_count: int) -> pa.Table:
        """Return the fragments to shuffle, each with its target collection."""
        block = self._block
        windows = self._single_windows._replace(
            anchor=hash_strings(block.texts(self._single_windows))
        )
        fragments = _Fragments(*map(np.concatenate, zip(self._usual, windows)))
        return pa.table(
            {
                "collection": (
                    fragments.anchor % np.uint64(block_count * _COLLECTIONS_PER_BLOCK)
                ).astype(np.int64),
                "doc_id": block.ids[fragments.row],
                "position": fragments.start + (block.number << _OFFSET_BITS),
                "fragment": block.texts(fragments).cast(pa.binary()),
            }
        )

    def repeated_windows(self, repeats: pa.Table) -> np.ndarray:
        """Return a mask over the block's bytes, marking the start of each window that occurs in an earlier document."""
        ids = self._block.ids
        is_repeat = np.zeros(len(self._block.data), bool)
        is_repeat[
            concat_ranges(repeats["start"].to_numpy(), repeats["windows"].to_numpy())
        ] = True
        for duplicates, originals in reversed(self._copies):
            is_later = np.repeat(
                ids[duplicates.row] > ids[originals.row], duplicates.windows
            )
            is_repeat[concat_ranges(duplicates.start, duplicates.windows)] = (
                is_later | is_repeat[concat_ranges(originals.start, originals.windows)]
            )
        return is_repeat

    def _firsts(self, fragments: _Fragments) -> _Fragments:
        """Deduplicate ``fragments`` by text, recording each duplicate and its first occurrence in ``_copies``."""
        string_ids = self._block.texts(fragments).dictionary_encode().indices.to_numpy()
        first_idx = np.unique(string_ids, return_index=True)[1][string_ids]
        is_duplicate = first_idx < np.arange(len(first_idx))
        self._copies.append(
            (fragments.take(is_duplicate), fragments.take(first_idx[is_duplicate]))
        )
        return fragments.take(~is_duplicate)


def _anchor_width(length: int) -> int:
    return length // 16 * 8


def _anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of consecutive windows with the same anchor."""
    width = _anchor_width(length)
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - length + 1, _HASH_CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + _HASH_CHUNK_BYTES + length - 1]
        eight_byte_hashes = mix64(
            np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        )
        hashes = eight_byte_hashes[: len(chunk) - width + 1]
        for shift in range(8, width, 8):
            hashes = (
                hashes * np.uint64(31) + eight_byte_hashes[shift : shift + len(hashes)]
            )
        hashes = _sliding_reduce(np.minimum, hashes, length - width + 1)
        starts, _ = find_runs(hashes)
        run_starts.append(chunk_start + starts)
        anchors.append(hashes[starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)
    starts, _ = find_runs(anchors)
    return run_starts[starts], mix64(anchors[starts])


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Ranges overlap, so ``combine`` must be idempotent."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_cells(block: _Block, block_count: int) -> pa.Table:
    anchors, counts = np.unique(block.fragments().anchor, return_counts=True)
    return blocks.build_cells(block.number, anchors, counts, block_count)


def _find_repeated_ranges(collection: pa.Table, length: int) -> pa.Table:
    """Return the ranges of consecutive windows in ``collection`` that also occur in an earlier document."""
    ids = collection["doc_id"].to_numpy()
    encoded = collection["fragment"].combine_chunks().dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    data, offsets = flatten(encoded.dictionary)
    sizes = np.diff(offsets)

    # A string with a unique anchor shares no windows with other strings, so its own minimum doc_id is final.
    earliest_ids = np.repeat(_min_id_by_group(string_ids, ids), sizes)
    may_overlap = _shares_anchor(data, offsets, length)
    is_indexed = np.repeat(may_overlap, sizes)
    index = build_index(data[is_indexed], lengths_to_offsets(sizes[may_overlap]))
    lcp_interval = np.cumsum(index.common < length)[index.rows()]
    earliest_ids[is_indexed] = _min_id_by_group(lcp_interval, earliest_ids[is_indexed])[
        lcp_interval
    ]

    n_windows = sizes[string_ids] - length + 1
    is_repeat = earliest_ids[concat_ranges(offsets[string_ids], n_windows)] < np.repeat(
        ids, n_windows
    )
    positions = concat_ranges(collection["position"].to_numpy(), n_windows)[is_repeat]
    starts, ends = find_runs(positions - np.arange(len(positions)))
    block, start = np.divmod(positions[starts], 1 << _OFFSET_BITS)
    return pa.table(
        {"block": block, "start": start, "windows": (ends - starts).astype(np.int32)}
    )


def _shares_anchor(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return whether each fragment in ``data`` shares its anchor with another fragment.

    All windows in a fragment have the same anchor, so only the first is checked.
    """
    run_starts, anchors = _anchor_runs(data, length)
    fragment_anchors = anchors[np.searchsorted(run_starts, offsets[:-1], "right") - 1]
    _, anchor_idx, anchor_counts = np.unique(
        fragment_anchors, return_inverse=True, return_counts=True
    )
    return anchor_counts[anchor_idx] > 1


def _min_id_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max(initial=0) + 1, _NO_DOCUMENT)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _remove_spans(
    block: _Block, is_repeat: np.ndarray, whole_characters: bool
) -> pa.Table:
    is_removed = _sliding_reduce(
        np.logical_or, np.pad(is_repeat, (block.length - 1, 0)), block.length
    )
    if whole_characters:
        _widen_to_characters(is_removed, block)

    transitions = np.flatnonzero(is_removed[1:] != is_removed[:-1]) + 1
    bounds = np.unique(np.concatenate([transitions, block.offsets]))
    is_span = is_removed[bounds[:-1]]
    start = bounds[:-1][is_span]
    end = bounds[1:][is_span]
    first_span = np.searchsorted(start, block.offsets)
    doc_start = np.repeat(block.offsets[:-1], np.diff(first_span))
    spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start], ["start", "end"]
    )
    kept_texts = unflatten(
        block.data[~is_removed],
        block.offsets - lengths_to_offsets(end - start)[first_span],
    )
    return pa.table(
        {
            "document": block.rows["document"],
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(first_span.astype(np.int32), spans),
            "kept": kept_texts.cast(pa.binary()),
        }
    )


def _widen_to_characters(is_removed: np.ndarray, block: _Block) -> None:
    is_continuation = np.append(block.data & 0xC0 == 0x80, False)
    is_continuation[block.offsets] = False
    continuation_idx = np.flatnonzero(is_continuation)
    for _ in range(3):
        is_removed[continuation_idx] |= is_removed[continuation_idx - 1]
        is_removed[continuation_idx - 1] |= is_removed[continuation_idx]
