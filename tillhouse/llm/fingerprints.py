"""Locality-sensitive text digests based on TLSH (Oliver, Cheng and Chen, 2013), with different hash functions.

A digest is 70 hex digits: one byte each for the checksum, length and quartile ratios, then two bits per bucket.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64

# The distance at which two texts are considered unrelated.
MAX_DISTANCE = 400

_BUCKET_BITS = 7
_WINDOW_BYTES = 5
_HEADER_DIGITS = 6
_CHUNK_BYTES = 1 << 13
# Each mask selects a triplet from a sliding window: the last byte and two of the preceding bytes.
_TRIPLETS = np.array(
    [
        [sum(0xFF << 8 * position for position in (*pair, _WINDOW_BYTES - 1))]
        for pair in combinations(range(_WINDOW_BYTES - 1), 2)
    ],
    np.uint64,
)
_MULTIPLIERS = mix64(_TRIPLETS) | np.uint64(1)


def fingerprint_documents(
    documents_df: DataFrame, *, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add the digest of each full ``text`` as the column ``output``, replacing any column of that name.

    A digest depends only on the text, so identical texts and duplicate rows have equal digests. Null text is treated
    as empty. Below about 50 bytes most buckets are empty, so distances are unreliable.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_digest(value.as_py() or b"") for value in texts], pa.string()
        )

    return documents_df.withColumn(
        output, F.arrow_udf(compute_digests, "string")(F.col(text).cast("binary"))
    )


def compute_digest(data: bytes) -> str:
    """Hash the triplets of every five-byte window into buckets and encode the quartile of each bucket's count."""
    counts = np.zeros(1 << _BUCKET_BITS, np.int64)
    padded = bytes(_WINDOW_BYTES - 1) + data + bytes(8)
    for offset in range(0, len(data), _CHUNK_BYTES):
        windows = np.ndarray(
            min(_CHUNK_BYTES, len(data) - offset), "<u8", padded, offset, (1,)
        ).copy()
        buckets = windows & _TRIPLETS
        buckets *= _MULTIPLIERS
        buckets >>= 64 - _BUCKET_BITS
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=len(counts))

    quartile_size = len(counts) // 4
    quartiles = np.sort(counts)[quartile_size - 1 : -1 : quartile_size]
    packed_codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ [64, 16, 4, 1]
    q1_ratio, q2_ratio = (15 * quartiles[:2] // max(quartiles[2], 1)).tolist()
    log_length = round(4 * math.log2(len(data) + 1))
    return bytes(
        [
            zlib.crc32(data) & 0xFF,
            log_length,
            q1_ratio << 4 | q2_ratio,
            *packed_codes.tolist(),
        ]
    ).hex()


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the distance between its quartiles, or 6 for opposite extremes. Length and quartile ratios add 1
    for the first step and 12 for each further step. A checksum mismatch adds 1.
    """

    def parse_field(offset: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, offset + 1, num_digits), 16, 10).cast("long")
            for digest in (left, right)
        ]

    def header_distance(a: Column, b: Column) -> Column:
        return F.greatest(F.abs(a - b) * 12 - 11, F.lit(0))

    def bucket_distance(a: Column, b: Column) -> Column:
        diff_bits = a.bitwiseXOR(b)
        low_bits = diff_bits.bitwiseAND(0x55555555)
        high_bits = F.shiftright(diff_bits, 1).bitwiseAND(0x55555555)
        both_bits = low_bits.bitwiseAND(high_bits)
        # Both bits differ between the inner quartiles (01 and 10) as well as between the extremes (00 and 11).
        inner_bits = both_bits.bitwiseAND(a.bitwiseXOR(F.shiftright(a, 1)))
        return (
            F.bit_count(low_bits)
            + 2 * F.bit_count(high_bits)
            + 3 * F.bit_count(both_bits)
            - 5 * F.bit_count(inner_bits)
        )

    distance = (
        F.least(header_distance(*parse_field(0, 2)), F.lit(1))
        + header_distance(*parse_field(2, 2))
        + header_distance(*parse_field(4, 1))
        + header_distance(*parse_field(5, 1))
    )
    for offset in range(_HEADER_DIGITS, _HEADER_DIGITS + (1 << _BUCKET_BITS) // 2, 8):
        distance += bucket_distance(*parse_field(offset, 8))
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(distance, F.lit(MAX_DISTANCE))
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (equal)."""
    return 1 - difference(left, right) / MAX_DISTANCE
