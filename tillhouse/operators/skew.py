"""Detect skewed join keys and distribute their rows across multiple tasks.

Adaptive query execution (AQE) can split both sides of an inner join and the preserved side of an outer join.
It cannot split the null-supplying side, or either side of a full outer join. Salting covers those cases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import materialize_with_metrics

ROWS_PER_TASK_SETTING = "spark.tillhouse.hotKeyRows"
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200

SALTED_KEY = "_salted_key"
IS_REPLICA = "_is_replica"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "500000"))


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Enable AQE skew handling for an input already partitioned by the join key, such as a per-key aggregate.

    AQE splits a hot key only if both inputs come directly from a shuffle, but Spark would normally reuse
    the existing partitioning. A no-op ``coalesce`` forces Spark to shuffle the input again.
    """
    return df.coalesce(2**31 - 1)


def is_sampled(spark: SparkSession) -> Column:
    """Return a predicate that samples just enough rows to detect a hot key."""
    return F.rand(0) < _SAMPLES_PER_HOT_KEY / get_hot_key_threshold(spark)


def get_sample_threshold(spark: SparkSession) -> float:
    """Return the sampled row count that corresponds to half the hot key threshold."""
    return min(_SAMPLES_PER_HOT_KEY, get_hot_key_threshold(spark)) / 2


def find_hot_keys(keys_by_side: Mapping[str, DataFrame]) -> DataFrame | None:
    """Return a join's hot keys with their ``left`` and ``right`` salt bucket counts, or None if there are none.

    ``keys_by_side`` maps ``left``, ``right`` or both to a DataFrame of that side's key columns. Counts are
    exact, so a side with multiple buckets is guaranteed to contain the key. The result is materialized so that
    Spark can use its size to decide whether to broadcast it.
    """
    keys = union_by_name(
        df.select(
            F.expr(_key_struct(df.columns)).alias("key"), F.lit(side).alias("side")
        )
        for side, df in keys_by_side.items()
    )
    spark = keys.sparkSession
    bucket_counts = [
        F.greatest(
            F.ceil(F.count_if(F.col("side") == side) / get_hot_key_threshold(spark)),
            F.lit(1),
        ).alias(side)
        for side in ("left", "right")
    ]
    hot_keys = (
        keys.groupBy("key")
        .agg(*bucket_counts)
        .filter(F.col("left") * F.col("right") > 1)
    )
    materialized, metrics = materialize_with_metrics(hot_keys, keys=F.count("*"))
    return materialized if metrics["keys"] else None


def add_salted_key(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, side: str
) -> DataFrame:
    """Add a salted key to one ``side`` of a join, such that every matching pair of rows joins exactly once.

    The salt for a hot key is a (left bucket, right bucket) pair. Each row is hashed to one bucket on its own side
    and replicated across all buckets of the other side. Rows with a null key are spread over separate salt values
    that never match.
    """
    other_side = "right" if side == "left" else "left"
    bucket_counts = hot_keys.selectExpr(
        "key AS _key", f"`{side}` AS _own_parts", f"`{other_side}` AS _other_parts"
    )
    key_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    # The partition ID spreads identical rows and, unlike a random number, is stable across task retries.
    row_hash = f"xxhash64({', '.join(map(quoted, df.columns))}, spark_partition_id())"
    salts = {
        side: f"pmod({row_hash}, if({key_not_null}, coalesce(_own_parts, 1), {2**31}))",
        other_side: f"if({key_not_null}, _other_part, -1)",
    }
    return (
        df.join(
            bucket_counts,
            F.expr(f"{_key_struct(keys)} = _key AND {key_not_null}"),
            "left",
        )
        .withColumn(
            "_other_part",
            F.expr("explode(sequence(0L, coalesce(_other_parts, 1) - 1))"),
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"struct({_key_struct(keys)}, {salts['left']}, {salts['right']}) AS {SALTED_KEY}",
            f"coalesce(_other_parts > 1, false) AS {IS_REPLICA}",
        )
    )


def _key_struct(keys: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{quoted(key)} AS key_{index}" for index, key in enumerate(keys))
        + ")"
    )
