"""Market basket analysis. A basket is the set of products on a receipt's non-voided, positive-quantity lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.measures import get_sold_lines
from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.scratch import materialize
from tillhouse.sources.feed_layouts import RECEIPT_KEY
from tillhouse.sources.feeds import open_feeds


def basket_item_pairs(
    spark: SparkSession, source: str, *, min_baskets: int = 3
) -> DataFrame:
    """Compute confidence and lift for each product pair that occurs in at least ``min_baskets`` baskets."""
    items, basket_count = _basket_items(spark, source)
    return find_frequent_pairs(items, min_baskets).selectExpr(
        "item_a AS plu_a",
        "item_b AS plu_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        "baskets / baskets_a AS confidence_ab",
        "baskets / baskets_b AS confidence_ba",
        f"double(baskets) * {basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_item_sets(
    spark: SparkSession,
    source: str,
    *,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all frequent itemsets, of any size, that meet both ``min_baskets`` and ``min_support``."""
    items, basket_count = _basket_items(spark, source)
    return find_frequent_itemsets(
        items, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        F.array_join("items", "|").alias("plu_set"),
        F.size("items").cast("bigint").alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def _basket_items(spark: SparkSession, source: str) -> tuple[DataFrame, int]:
    """Return the distinct products of each basket, materialized for reuse, and the basket count."""
    lines = get_sold_lines(open_feeds(spark, source), "stdetail_qty").filter(
        "stdetail_qty > 0"
    )
    items = materialize(
        lines.selectExpr(f"{RECEIPT_KEY} AS basket", "plu AS item").distinct()
    )
    return items, items.select("basket").distinct().count()
