"""Pack tokenised documents into training sequences of near-equal length."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bounded_batches
from tillhouse.llm.corpus import select_binary_text, with_valid_text
from tillhouse.llm.differencing import pack_windows
from tillhouse.llm.token_ids import ID_BYTES, TextEncoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>, token_ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    longest_rest: int = 768,
    end_id: int = 1,
    pad_id: int = 0,
    order: Sequence[Column | str] = ("doc_id",),
    pool: int = 1024,
) -> DataFrame:
    """Tokenise ``documents``, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Each document is split into as many full sequences as possible, and the remainder into near-equal pieces of at
    most ``longest_rest`` tokens. Smaller pieces balance better; set it to ``capacity`` to avoid splitting documents
    that fit in one sequence. Documents are sorted by ``order`` and bin-packed by ``differencing.pack_windows`` in
    pools of ``pool`` consecutive pieces, which preserves curriculum order and limits a task to one pool in memory
    at a time. A larger pool reduces padding but is more expensive to pack.

    Returns one row per sequence: ``sequence_id``, increasing with the sort order but not consecutive; ``n_tokens``;
    ``pieces``, each with ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens`` and its ``offset``
    in the sequence; and ``token_ids`` as little-endian unsigned 32-bit integers. ``token_ids`` is padded to
    ``capacity`` with ``pad_id``, unless the token count is a power of two.

    Null or empty text encodes to just ``end_id``. All rows are packed, including duplicates and rows with a null
    id. Ties in the sort order are broken by a hash of id and text. Other columns are ignored.
    """
    if min(capacity, longest_rest, pool) < 1:
        raise ValueError("capacity, longest_rest and pool must be at least 1")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Python workers reuse their copy of a broadcast variable, so the encoder's word cache persists across tasks.
    encoder_cache = documents.sparkSession.sparkContext.broadcast({})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode_documents(
            batches, tokenizer_json, encoder_cache.value, end_id
        )
        pieces = (
            piece
            for doc_id, ids in encoded
            for piece in _split_into_pieces(doc_id, ids, capacity, longest_rest)
        )
        while pooled_pieces := list(islice(pieces, pool)):
            yield _pack_sequences(pooled_pieces, capacity, pad_id)

    text_df = select_binary_text(
        with_valid_text(documents), F.struct(*order).alias("place")
    )
    sorted_df = text_df.repartitionByRange("place", F.xxhash64("doc_id", "text"))
    sorted_df = sorted_df.sortWithinPartitions(
        "place", F.xxhash64("doc_id", "text")
    ).drop("place")
    return sorted_df.mapInArrow(pack_partition, _SEQUENCES_SCHEMA).selectExpr(
        "monotonically_increasing_id() AS sequence_id",
        "element_at(pieces, -1).offset + element_at(pieces, -1).length AS n_tokens",
        "pieces",
        "token_ids",
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with its ``token_ids`` and their CRC32 checksum."""
    pieces = sequences.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).withColumn(
        "token_ids",
        F.expr(f"substring(token_ids, offset * {ID_BYTES} + 1, length * {ID_BYTES})"),
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def _encode_documents(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    encoder_cache: dict[str, TextEncoder],
    end_id: int,
) -> Iterator[tuple[int | None, bytes]]:
    for batch in bounded_batches(batches):
        if tokenizer_json not in encoder_cache:
            encoder_cache[tokenizer_json] = TextEncoder(tokenizer_json)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder_cache[tokenizer_json].encode(batch["text"]),
        ):
            yield doc_id, ids + end_id.to_bytes(ID_BYTES, "little")


def _split_into_pieces(
    doc_id: int | None, ids: bytes, capacity: int, longest_rest: int
) -> Iterator[_Piece]:
    total = len(ids) // ID_BYTES
    remainder = total % capacity
    n_parts = -(-remainder // longest_rest)
    bounds = [
        *range(0, total + 1, capacity),
        *(total - remainder + remainder * i // n_parts for i in range(1, n_parts + 1)),
    ]
    for start, end in pairwise(bounds):
        yield _Piece(
            doc_id, start, end - start, total, ids[start * ID_BYTES : end * ID_BYTES]
        )


def _pack_sequences(pool: list[_Piece], capacity: int, pad_id: int) -> pa.RecordBatch:
    short_indices = [
        index for index, piece in enumerate(pool) if piece.length < capacity
    ]
    bins = pack_windows([pool[index].length for index in short_indices], capacity)
    windows = [sorted(short_indices[item] for item in items) for items in bins]
    windows += [[index] for index, piece in enumerate(pool) if piece.length == capacity]

    layouts, token_buffers = [], []
    for window in sorted(windows):
        pieces = [pool[index] for index in window]
        *offsets, n_tokens = accumulate((piece.length for piece in pieces), initial=0)
        padding = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
        layouts.append(
            [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)]
        )
        token_buffers.append(
            b"".join(piece.ids for piece in pieces)
            + pad_id.to_bytes(ID_BYTES, "little") * padding
        )
    layout_type = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))
    return pa.record_batch(
        {
            "pieces": pa.array(layouts, layout_type),
            "token_ids": pa.array(token_buffers, pa.binary()),
        }
    )
