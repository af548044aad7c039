"""Inputs and measures shared by several reports. Reports count each receipt's current version once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import sum_columns
from tillhouse.functions.text import filled, is_non_empty
from tillhouse.operators.skew import allow_skew_split
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    RECEIPT_KEY,
)
from tillhouse.sources.feeds import Feeds

# Maps each report measure to the header amount column that it sums.
HEADER_AMOUNTS = {
    "net_sales": "st_net_price",
    "tax": "st_tax",
    "discount": "st_total_discount",
}


def truncate_to_month(date_column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date_column, "month").alias("month")


def get_sold_lines(feeds: Feeds, *columns: str, exact: Sequence[str] = ()) -> DataFrame:
    """Return the current receipt lines that have a product code and are not voided."""
    lines = feeds.current(
        LINES, RECEIPT_KEY, "plu", "stdetail_flag_void", *columns, exact=exact
    )
    return (
        lines.filter("stdetail_flag_void = 0")
        .filter(is_non_empty("plu"))
        .drop("stdetail_flag_void")
    )


def aggregate_daily_store_sales(feeds: Feeds) -> DataFrame:
    """Aggregate ``receipts`` and ``net_sales`` by branch and ``date``, and add the branch's finance ``store_code``."""
    headers = feeds.current(
        HEADERS, "st_branch_id", "st_transaction_date", exact=["st_net_price"]
    )
    daily_sales = headers.groupBy(
        "st_branch_id", F.col("st_transaction_date").alias("date")
    ).agg(F.count("*").alias("receipts"), *sum_columns(net_sales="st_net_price"))
    store_codes = feeds.valid(BRANCHES, "branch_id", "branch_sap").toDF(
        "st_branch_id", "store_code"
    )
    return daily_sales.join(store_codes, "st_branch_id", "left")


def get_dated_payments(feeds: Feeds, label_column: str) -> DataFrame:
    """Return current payments with the header date and the tender's minimum non-blank ``label_column``, or null."""
    payments = feeds.current(
        PAYMENTS, RECEIPT_KEY, "payment_types", exact=["paid_paid_amount"]
    )
    dates = feeds.current(HEADERS, RECEIPT_KEY, "st_transaction_date")
    labels = (
        feeds.valid(PAYMENT_TYPES)
        .groupBy("payment_types")
        .agg(F.min(filled(label_column)).alias(label_column))
    )
    return payments.join(labels, "payment_types", "left").join(
        allow_skew_split(dates), RECEIPT_KEY, "left"
    )
