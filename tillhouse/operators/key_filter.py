"""Prefilter a large history table by the keys of an incoming batch, without shuffling the history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import Workspace

# Caps the bitmap at 2 ** _WORD_BITS (word index, bitmask) rows, regardless of the number of keys.
_WORD_BITS = 19


class KeyFilter:
    """A single-hash Bloom filter built from the ``key`` columns of ``rows``.

    It allows false positives but no false negatives, and rows with the same key always pass or fail together.
    With many millions of keys the false positive rate rises, which affects performance but not correctness.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], workspace: Workspace):
        self._key = list(key)
        self._words = workspace.store(
            rows.groupBy(self._word().alias("_word")).agg(
                F.bit_or(self._bit()).alias("_bits")
            )
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        return self._marked(rows).filter("_passes").select(*rows.columns)

    def held_back(self, rows: DataFrame) -> DataFrame:
        return self._marked(rows).filter("NOT _passes").select(*rows.columns)

    def checked(self, rows: DataFrame, condition: str) -> DataFrame:
        """Apply ``condition`` to rows that pass the key filter. Other rows are kept without evaluating it."""
        return (
            self._marked(rows)
            .filter(f"NOT _passes OR ({condition})")
            .select(*rows.columns)
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._words), self._word() == F.col("_word"), "left"
        )
        return joined.withColumn(
            "_passes", F.coalesce("_bits", F.lit(0)).bitwiseAND(self._bit()) != 0
        )

    def _word(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*self._key), 64 - _WORD_BITS)

    def _bit(self) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.xxhash64(*self._key).bitwiseAND(63).cast("int"),
        )
