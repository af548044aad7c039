"""Deduplicate rows, and count, merge and compare duplicates.

Groups are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import filled, quoted
from tillhouse.operators.skew import allow_skew_split

# Maximum number of copies generated from a single array in repeat_rows.
_COPIES_PER_BLOCK = 10_000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``columns`` of the maximum row per key, compared lexicographically with nulls lowest."""
    max_struct = F.expr(f"max(struct({', '.join(map(quoted, columns))})) AS _greatest")
    return df.groupBy(*keys).agg(max_struct).select(*keys, "_greatest.*")


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(count_col))


def merge_duplicate_counts(
    counts: DataFrame, count_col: str, total_col: str, ignored_cols: Sequence[str]
) -> DataFrame:
    """Add ``total_col``, the sum of ``count_col`` over rows that differ only in ``ignored_cols``.

    One row per group gets the total and the others get null.
    The window runs over distinct rows, so duplicates do not increase its size.
    """
    partition_cols = [
        quoted(name)
        for name in counts.columns
        if name not in (count_col, *ignored_cols)
    ]
    window = Window.partitionBy(*partition_cols).orderBy(*map(quoted, ignored_cols))
    total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return counts.withColumn(total_col, F.when(F.row_number().over(window) == 1, total))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Invert ``count_duplicates``. Rows with very large counts are expanded in blocks across multiple tasks."""
    block_start = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_BLOCK))
    )
    blocks = df.filter(F.col(count_col) > 0).withColumn("_first_copy", block_start)
    block_size = F.least(
        F.col(count_col) - F.col("_first_copy"), F.lit(_COPIES_PER_BLOCK)
    )
    return (
        blocks.repartition(*map(quoted, blocks.columns))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size)))
        .drop(count_col, "_first_copy", "_copy")
    )


def summarize_duplicates(lines: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicated line counts, and the maximum copies of any line.

    Only the SHA-256 digest of each line's text fields is shuffled. The field delimiter and null marker are
    bytes that never occur in UTF-8, so different lines always produce different hash inputs.
    """
    fields = ", ".join(
        f"coalesce({quoted(name)}, string(x'FE'))" for name in lines.columns
    )
    digests = lines.selectExpr(
        f"unhex(sha2(concat_ws(string(x'FF'), {fields}), 256)) AS digest"
    )
    return count_duplicates(digests, "_copies").agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_lines"),
        F.count("*").alias("distinct_lines"),
        F.count_if(F.col("_copies") > 1).alias("repeated_lines"),
        F.coalesce(F.max("_copies"), F.lit(0)).alias("max_copies"),
    )


def multiset_difference(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames, with both counts."""
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    counts = combined.groupBy(*map(quoted, left.columns)).agg(
        F.count_if("_is_left").alias(left_count_col),
        F.count_if(~F.col("_is_left")).alias(right_count_col),
    )
    return counts.filter(F.col(left_count_col) != F.col(right_count_col))


def fill_blanks_from_group(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    within: Sequence[str] = (),
    donors: DataFrame | None = None,
) -> DataFrame:
    """Fill blanks in each of ``columns`` with the maximum non-blank value among rows with the same ``keys``.

    The maximums are aggregated and joined back, which, unlike a window, is safe for hot keys.

    ``within`` adds join keys that are not null-safe; input already partitioned by them is not reshuffled.
    ``donors`` is a cheaper DataFrame with the same non-blank values per key, used to avoid computing ``df`` twice.
    """
    max_exprs = {f"_greatest_{name}": F.max(filled(name)) for name in columns}
    group_key = F.struct(*keys).alias("_siblings")
    donors = (df if donors is None else donors).filter(
        F.coalesce(*map(filled, columns)).isNotNull()
    )
    fill_values = donors.groupBy(*within, group_key).agg(
        *[value.alias(name) for name, value in max_exprs.items()]
    )
    fill_exprs = {
        name: F.coalesce(filled(name), f"_greatest_{name}", name) for name in columns
    }
    joined = df.select("*", group_key).join(
        allow_skew_split(fill_values), [*within, "_siblings"], "left"
    )
    return joined.withColumns(fill_exprs).select(*map(quoted, df.columns))
