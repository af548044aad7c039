"""Equi-join that merges overlapping columns, used to build all fact tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty, quoted
from tillhouse.operators import skew
from tillhouse.scratch import materialize

# Supported join types, mapped to their Spark equivalents.
JOIN_TYPES = {
    "left": "left",
    "right": "right",
    "inner": "inner",
    "all": "inner",
    "outer": "full",
}
MATCHED = "matched"

Keys = str | Sequence[str]


def merge_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    how: str = "left",
    *,
    right_on: Keys | None = None,
    matched: str | None = None,
    skewed: bool = False,
) -> DataFrame:
    """Join two DataFrames, merging columns that share a name.

    For matched rows, the right value of a shared column overwrites the left one, even if it is null.
    In a right join, the left value takes precedence instead. Null keys never match, and duplicate keys
    on either side fan out.

    ``right_on`` specifies the right join keys if they differ from ``on``. ``matched`` names an optional
    boolean output column that flags matched rows. ``skewed`` distributes hot keys across multiple tasks
    without changing the result; for outer joins, this eagerly counts the rows per key.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"unknown join type {how!r}: use one of {', '.join(JOIN_TYPES)}"
        )
    left_keys = _validate_keys(left, on, "left")
    right_keys = _validate_keys(right, on if right_on is None else right_on, "right")
    if len(left_keys) != len(right_keys):
        raise ValueError(
            f"{len(left_keys)} left keys do not pair with {len(right_keys)} right keys"
        )
    if matched in left.columns + right.columns:
        raise ValueError(f"the match flag {matched!r} is already a column")

    how = JOIN_TYPES[how]
    if how == "right":
        left, left_keys, right, right_keys, how = (
            right,
            right_keys,
            left,
            left_keys,
            "left",
        )
    if skewed:
        left = skew.allow_skew_split(left)
        right = skew.allow_skew_split(right)
    join_fn = _salted_join if skewed and how != "inner" else _join
    joined = join_fn(left, left_keys, right, right_keys, how)
    return (
        joined.withColumnRenamed("_matched", matched)
        if matched
        else joined.drop("_matched")
    )


def fill_unmatched(
    joined: DataFrame, defaults: Mapping[str, Any], matched: str = MATCHED
) -> DataFrame:
    """Apply ``defaults`` (literals or columns) to unmatched rows. Nulls in matched rows are preserved."""
    return joined.withColumns(
        {
            name: F.when(F.col(matched), F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def drop_blank_matches(
    joined: DataFrame, column: str, matched: str = MATCHED
) -> DataFrame:
    """Drop matched rows where ``column`` is blank. Unmatched rows are preserved."""
    return joined.filter(~F.col(matched) | is_non_empty(column))


def _validate_keys(df: DataFrame, keys: Keys, side: str) -> list[str]:
    if isinstance(keys, str):
        keys = [keys]
    if not isinstance(keys, Sequence) or not all(isinstance(key, str) for key in keys):
        raise TypeError(
            f"the {side} keys must be a column name or a list of them, not {keys!r}"
        )
    if not keys or len(set(keys)) < len(keys):
        raise ValueError(
            f"the {side} keys must name at least one column, and each only once: {keys!r}"
        )
    if missing_keys := [key for key in keys if key not in df.columns]:
        raise ValueError(f"the {side} side has no column {', '.join(missing_keys)}")
    return list(keys)


def _join(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    how: str,
) -> DataFrame:
    right_aliases = {
        name: f"_right_{name}" if name in left.columns else name
        for name in right.columns
    }
    key_pairs = list(zip(left_keys, right_keys))
    condition = " AND ".join(
        f"{quoted(lkey)} = {quoted(right_aliases[rkey])}" for lkey, rkey in key_pairs
    )
    joined = left.withColumn("_in_left", F.lit(True)).join(
        right.toDF(*right_aliases.values()).withColumn("_in_right", F.lit(True)),
        F.expr(condition),
        how,
    )

    def build_merge_expr(name: str) -> str:
        # Leave the join key unchanged so that a later join on it can reuse this partitioning.
        if name not in right_aliases or (how != "full" and (name, name) in key_pairs):
            return quoted(name)
        return f"if(_in_right, {quoted(right_aliases[name])}, {quoted(name)}) AS {quoted(name)}"

    return joined.selectExpr(
        *map(build_merge_expr, left.columns),
        *[quoted(name) for name in right.columns if right_aliases[name] == name],
        "_in_left IS NOT NULL AND _in_right IS NOT NULL AS _matched",
    )


def _salted_join(
    left: DataFrame,
    left_keys: list[str],
    right: DataFrame,
    right_keys: list[str],
    how: str,
) -> DataFrame:
    # Materialize an input before counting its keys to avoid computing it twice.
    right = materialize(right)
    keys_by_side = {"right": right.select(*map(quoted, right_keys))}
    if how == "full":
        left = materialize(left)
        keys_by_side["left"] = left.select(*map(quoted, left_keys))
    else:
        keys_by_side["right"] = keys_by_side["right"].dropna()
    hot_keys = skew.find_hot_keys(keys_by_side)
    if hot_keys is None:
        return _join(left, left_keys, right, right_keys, how)
    left = skew.add_salted_key(left, left_keys, hot_keys, "left")
    right = skew.add_salted_key(right, right_keys, hot_keys, "right")
    joined = _join(left, [skew.SALTED_KEY], right, [skew.SALTED_KEY], how)
    # Drop replicas that hit an empty salt bucket: their key has matches in other buckets.
    return joined.filter(f"_matched OR NOT {skew.IS_REPLICA}").drop(
        skew.SALTED_KEY, skew.IS_REPLICA
    )
