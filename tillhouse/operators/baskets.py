"""Frequent itemset mining over a materialized table of distinct (``basket``, ``item``) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.duplicates import count_duplicates
from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import allow_skew_split
from tillhouse.scratch import Workspace, materialize

# Each item's membership in the largest baskets is stored in a bigint bitmask.
_MASK_BITS = 63


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a < item_b`` found in at least ``min_baskets`` baskets, with pair and item support counts.

    Counts are exact, and the number of pairs generated per row is bounded regardless of basket size:

    * Infrequent items are pruned first.
    * A frequent pair must occur outside the ``min_baskets - 1`` largest baskets. Those are only checked
      for pairs found elsewhere, so a single very large basket has linear cost.
    * Other baskets are split into blocks of about ``block_size`` items. Identical blocks are processed once,
      each task combines two blocks at a time, and pair counts are partially aggregated before the shuffle.
    """
    basket_sizes = count_duplicates(items.select("basket"), "size")
    largest_baskets = basket_sizes.orderBy(F.desc("size"), "basket").take(
        min(min_baskets - 1, _MASK_BITS)
    )
    bit_cases = [
        F.when(F.col("basket") == row.basket, 1 << rank)
        for rank, row in enumerate(largest_baskets)
    ]
    basket_bit = F.coalesce(*bit_cases, F.lit(0))

    frequent = items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("largest")
    )
    frequent = materialize(frequent.filter(F.col("baskets") >= min_baskets))
    candidate_items = items.filter(basket_bit == 0).join(frequent, "item", "left_semi")
    oversized_baskets = allow_skew_split(
        basket_sizes.filter(F.col("size") > block_size)
    )
    block_id = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / block_size))
    blocks = _group_into_blocks(
        candidate_items.join(oversized_baskets, "basket", "left"), block_id
    )
    pairs = _pairs_within_blocks(blocks).unionByName(_pairs_across_blocks(blocks))
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .join(frequent.toDF("item_a", "baskets_a", "largest_a"), "item_a")
        .join(frequent.toDF("item_b", "baskets_b", "largest_b"), "item_b")
        .withColumn("baskets", F.expr("baskets + bit_count(largest_a & largest_b)"))
        .filter(F.col("baskets") >= min_baskets)
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return itemsets found in at least ``min_baskets`` baskets, as sorted ``items`` with a ``baskets`` count.

    Itemsets grow by one item per iteration, and each iteration is materialized. Each frequent itemset keeps its
    basket suffixes in ``later``, pruned to the frequent extensions of its parent, so those arrays shrink quickly.
    Identical suffixes are processed once. Infrequent items are pruned before baskets are collected into arrays.
    """
    frequent = materialize(
        count_duplicates(items.select("item"), "baskets").filter(
            F.col("baskets") >= min_baskets
        )
    )
    baskets = (
        items.join(frequent, "item", "left_semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("later"))
    )
    projected = count_duplicates(
        baskets.selectExpr("slice(later, 1, 0) AS items", "sort_array(later) AS later"),
        "baskets",
    )
    itemsets = [frequent.selectExpr("array(item) AS items", "baskets")]
    support = F.sum("baskets").alias("baskets")
    with Workspace(items.sparkSession) as workspace:
        while True:
            extended = projected.selectExpr(
                "*", "posexplode(later) AS (place, item)"
            ).filter("place + 1 < size(later)")
            extended = extended.groupBy(
                F.array_append("items", F.col("item")).alias("items"),
                F.expr("slice(later, place + 2, size(later)) AS later"),
            )
            projected, metrics = workspace.store_and_measure(
                extended.agg(support), open_sets=F.count("*")
            )
            if not metrics["open_sets"]:
                return union_by_name(itemsets)
            counts = (
                projected.selectExpr("items", "explode(later) AS item", "baskets")
                .groupBy("items", "item")
                .agg(support)
            )
            level = materialize(counts.filter(F.col("baskets") >= min_baskets))
            itemsets.append(
                level.selectExpr("array_append(items, item) AS items", "baskets")
            )
            extensions = allow_skew_split(
                level.groupBy("items").agg(F.collect_list("item").alias("extensions"))
            )
            projected = projected.join(extensions, "items").withColumn(
                "later", F.array_intersect("later", "extensions")
            )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_into_blocks(items: DataFrame, block_id: Column) -> DataFrame:
    grouped = items.withColumn("block", block_id).groupBy("basket", "block")
    return grouped.agg(F.sort_array(F.collect_list("item")).alias("items"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        count_duplicates(blocks.filter("size(items) > 1").select("items"), "baskets")
        .selectExpr("baskets", "items", "posexplode(items) AS (position, item_a)")
        .selectExpr(
            "baskets",
            "item_a",
            "explode(slice(items, position + 2, size(items))) AS item_b",
        )
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.filter("block > 0")
        .selectExpr(
            "basket", "items AS others", "explode(sequence(0L, block - 1)) AS block"
        )
        .join(blocks, ["basket", "block"])
        .repartition(_get_shuffle_partitions(blocks), "items", "others")
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "1L AS baskets",
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
        )
    )
