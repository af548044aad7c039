"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of data volume or skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.measures import truncate_to_month
from tillhouse.functions.amounts import sum_columns
from tillhouse.functions.text import is_non_empty
from tillhouse.sources.feed_layouts import HEADERS, ORDER_LINES
from tillhouse.sources.feeds import open_feeds

# 2**13 registers give a standard error of about 1.2%.
_HYPERLOGLOG_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# This many counters keep the count error below 0.1% of the row count.
_MAX_TRACKED_VALUES = 4096
_ORDER_FIELDS = ("branch_id", "plu", "dorder_upref")


def approx_distinct_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct loyalty customers per branch and month, per branch, and chain-wide.

    HyperLogLog sketches are built from the headers once, then merged for the coarser rollup levels.
    """
    headers = open_feeds(spark, source).valid(
        HEADERS, "st_branch_id", "st_transaction_date", "st_customer_id"
    )
    monthly_sketches = (
        headers.filter(is_non_empty("st_customer_id") & is_non_empty("st_branch_id"))
        .groupBy("st_branch_id", truncate_to_month("st_transaction_date"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("st_customer_id", _HYPERLOGLOG_BITS).alias("sketch"),
        )
    )
    estimates = monthly_sketches.rollup("st_branch_id", "month").agg(
        *sum_columns(header_rows="rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )
    level_sql = "CASE WHEN st_branch_id IS NULL THEN 'chain' WHEN month IS NULL THEN 'branch' ELSE 'branch_month' END"
    return estimates.selectExpr(f"{level_sql} AS level", "*")


def approx_receipt_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net receipt value per branch, excluding returns."""
    headers = open_feeds(spark, source).current(
        HEADERS, "st_branch_id", "st_net_price", "st_flag_return"
    )
    quantiles = F.percentile_approx(
        "st_net_price", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        headers.filter("st_flag_return = 0")
        .groupBy("st_branch_id")
        .agg(F.count("*").alias("receipts"), quantiles.alias("values"))
        .selectExpr(
            "st_branch_id",
            "receipts",
            "values[0] AS p50",
            "values[1] AS p90",
            "values[2] AS p99",
        )
    )


def approx_frequent_order_values(
    spark: SparkSession, source: str, *, min_share: float = 0.015
) -> DataFrame:
    """Estimate in one pass which branches, products and modifiers appear in at least ``min_share`` of order lines."""
    top_k = int(1 / min_share) + 1
    summary_exprs = [f"""struct(
            '{field}' AS field,
            count_if({field} <> '') AS total_rows,
            approx_top_k({field}, {top_k}, {max(top_k, _MAX_TRACKED_VALUES)})
                FILTER (WHERE {field} <> '') AS leaders)""" for field in _ORDER_FIELDS]
    return (
        open_feeds(spark, source)
        .valid(ORDER_LINES, *_ORDER_FIELDS)
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("inline(summaries)")
        .selectExpr("field", "inline(leaders) AS (value, estimated_rows)", "total_rows")
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )
