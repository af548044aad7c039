"""Build one summary row per receipt. Each feed is aggregated to that grain before joining to avoid fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.amounts import decimals_to_double, sum_columns
from tillhouse.functions.text import filled, is_non_empty
from tillhouse.operators.duplicates import count_duplicates
from tillhouse.operators.skew import allow_skew_split
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    LINES,
    ORDER_KEY,
    ORDER_LINES,
    PAYMENTS,
    RECEIPT_KEY,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TICKETS,
    TILL_ACTIONS,
)
from tillhouse.sources.feeds import Feeds

_HEADER_COLUMNS = (
    RECEIPT_KEY,
    "st_transaction_date",
    "st_branch_id",
    "st_cashier_id",
    "st_customer_id",
    "st_flag_return",
    "st_net_price",
    "st_tax",
    "st_total_discount",
    "st_total_paid",
)
_TOTALS = [
    "line_count",
    "quantity",
    "lines_net",
    "payments",
    "payments_total",
    "order_lines",
]


def build_receipt_summaries(feeds: Feeds) -> DataFrame:
    """Enrich each current header with per-receipt aggregates from the other feeds and its transaction ``month``."""
    actions = feeds.valid(
        TILL_ACTIONS, RECEIPT_KEY, "datetime_trans", "type_trans"
    ).filter(is_non_empty("type_trans"))
    discounted_receipts = (
        feeds.valid(STAFF_DISCOUNTS)
        .filter("flag_void = 0")
        .select(RECEIPT_KEY)
        .distinct()
    )
    summaries = [
        _lines(feeds),
        _aggregate_payments(feeds),
        _count_order_lines(feeds),
        feeds.valid(SERVICE_TYPES)
        .groupBy(RECEIPT_KEY)
        .agg(F.min(filled("dtype")).alias("dtype")),
        actions.groupBy(RECEIPT_KEY).agg(
            F.min("datetime_trans").alias("first_action_at")
        ),
        discounted_receipts.withColumn("staff_discount", F.lit(True)),
    ]
    receipts = feeds.current(HEADERS, *_HEADER_COLUMNS)
    for summary in summaries:
        receipts = receipts.join(summary, RECEIPT_KEY, "left")
    branches = feeds.valid(BRANCHES, "branch_id", "branch_sap").withColumnRenamed(
        "branch_id", "st_branch_id"
    )
    receipts = receipts.join(branches, "st_branch_id", "left").withColumn(
        "month", F.trunc("st_transaction_date", "month")
    )
    return (
        decimals_to_double(receipts)
        .fillna(0, _TOTALS)
        .fillna({"staff_discount": False})
    )


def _lines(feeds: Feeds) -> DataFrame:
    measures = {"quantity": "stdetail_qty", "lines_net": "stdetail_net_price"}
    lines = feeds.current(
        LINES, RECEIPT_KEY, "stdetail_flag_void", exact=list(measures.values())
    )
    non_void_lines = lines.filter("stdetail_flag_void = 0")
    return non_void_lines.groupBy(RECEIPT_KEY).agg(
        F.count("*").alias("line_count"), *sum_columns(**measures)
    )


def _aggregate_payments(feeds: Feeds) -> DataFrame:
    payments = feeds.current(
        PAYMENTS, RECEIPT_KEY, "seq", "payment_types", exact=["paid_paid_amount"]
    )
    return payments.groupBy(RECEIPT_KEY).agg(
        F.count("*").alias("payments"),
        *sum_columns(payments_total="paid_paid_amount"),
        F.expr(
            "min(struct(-abs(paid_paid_amount), seq, payment_types)).payment_types AS main_payment_type"
        ),
    )


def _count_order_lines(feeds: Feeds) -> DataFrame:
    tickets = (
        feeds.valid(TICKETS, RECEIPT_KEY, *ORDER_KEY)
        .filter(is_non_empty(RECEIPT_KEY))
        .distinct()
    )
    line_counts = count_duplicates(
        feeds.valid(ORDER_LINES, *ORDER_KEY, "order_idx").distinct().drop("order_idx"),
        "order_lines",
    )
    return (
        tickets.join(allow_skew_split(line_counts), list(ORDER_KEY))
        .groupBy(RECEIPT_KEY)
        .agg(*sum_columns("order_lines"))
    )
