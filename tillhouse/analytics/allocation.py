"""Allocate payments to product groups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import (
    narrow_decimal,
    decimals_to_double,
    safe_divide,
    sum_columns,
)
from tillhouse.functions.text import filled, is_non_empty
from tillhouse.sources.feed_layouts import (
    ITEMS,
    LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    RECEIPT_KEY,
)
from tillhouse.sources.feeds import Feeds, open_feeds

_SHARE_TYPE = "decimal(37, 14)"
_TENDER_NAME_COLUMNS = ("paid_payment_description", "paid_types")


def tender_sales_by_product_group(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each payment to its receipt's product groups pro rata by net price, and sum by tender and group.

    A payment stays unallocated if its receipt has no lines or their total is 0. Each share is the difference between
    consecutive running totals, the last of which is the payment itself, so a tender's amounts add up exactly.
    """
    feeds = open_feeds(spark, source)
    payments = feeds.current(
        PAYMENTS, RECEIPT_KEY, "payment_types", exact=["paid_paid_amount"]
    )
    payment_totals = payments.groupBy(RECEIPT_KEY, "payment_types").agg(
        F.count("*").alias("payments"), *sum_columns(paid="paid_paid_amount")
    )

    def prorate_payment(cumulative_net: Column) -> Column:
        prorated = (
            F.col("paid").cast("double") * safe_divide(cumulative_net, "total")
        ).cast(_SHARE_TYPE)
        return F.when(
            cumulative_net == F.col("total"), F.col("paid").cast(_SHARE_TYPE)
        ).otherwise(prorated)

    allocation = F.expr(
        "CASE WHEN total IS NULL THEN 'no_lines' WHEN total = 0 THEN 'zero_total' ELSE 'shared' END"
    )
    is_allocated = F.col("total") != 0
    share = prorate_payment(narrow_decimal("so_far")) - prorate_payment(
        narrow_decimal("so_far") - narrow_decimal("net")
    )
    shares = payment_totals.join(
        _aggregate_product_groups(feeds), RECEIPT_KEY, "left"
    ).select(
        "payment_types",
        allocation.alias("allocation"),
        F.when(is_allocated, F.col("item_burui")).alias("item_burui"),
        "payments",
        F.when(is_allocated, share)
        .otherwise(F.col("paid").cast(_SHARE_TYPE))
        .alias("amount"),
    )
    totals = shares.groupBy("payment_types", "allocation", "item_burui").agg(
        *sum_columns("payments", "amount")
    )
    tenders = feeds.valid(PAYMENT_TYPES).groupBy("payment_types")
    tenders = tenders.agg(
        *[F.min(filled(name)).alias(name) for name in _TENDER_NAME_COLUMNS]
    )
    labelled_totals = totals.join(tenders, "payment_types", "left")
    return decimals_to_double(
        labelled_totals.select(*tenders.columns, *totals.columns[1:])
    )


def _aggregate_product_groups(feeds: Feeds) -> DataFrame:
    """Return the ``net`` price per receipt and product group, its running total ``so_far`` and the receipt ``total``.

    A receipt whose total is 0 keeps one row. Each window partition has at most one row per product group in the
    item master.
    """
    items = feeds.valid(ITEMS).filter(is_non_empty("plu"))
    product_groups = items.groupBy("plu").agg(
        F.min(filled("item_burui")).alias("item_burui")
    )
    lines = feeds.current(
        LINES, RECEIPT_KEY, "plu", "stdetail_flag_void", exact=["stdetail_net_price"]
    )
    grouped = (
        lines.filter("stdetail_flag_void = 0")
        .join(product_groups, "plu", "left")
        .groupBy(RECEIPT_KEY, "item_burui")
    )

    receipt_window = Window.partitionBy(RECEIPT_KEY)
    ordered_window = receipt_window.orderBy("item_burui")
    group_totals = grouped.agg(*sum_columns(net="stdetail_net_price")).withColumns(
        {
            "so_far": F.sum("net").over(ordered_window),
            "total": F.sum("net").over(receipt_window),
            "place": F.rank().over(ordered_window),
        }
    )
    return group_totals.filter("total <> 0 OR place = 1")
