"""Join tickets, which link orders to receipts, with the order lines sent to the bar."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import MATCHED, fill_unmatched, merge_join
from tillhouse.sources.feed_layouts import ORDER_KEY, ORDER_LINES, RECEIPT_KEY, TICKETS
from tillhouse.sources.feeds import Feeds, open_feeds

# Product code for a card top-up, the only type of sale with no order lines.
TOP_UP_PLU = "SCCRM01"

TICKET_COLUMNS = (
    RECEIPT_KEY,
    "sales_date",
    "cash_register_id",
    "order_id",
    "branch_id",
    "micros_transaction_number",
)
ORDERED_ITEM_COLUMNS = (
    "plu",
    "dorder_ordertxt",
    "pdisc",
    "price",
    "dorder_upref",
    "dorder_receiveon",
)
ORDER_LINE_COLUMNS = (*ORDER_KEY, *ORDERED_ITEM_COLUMNS)


def is_chargeable() -> Column:
    """Check whether an order line counts as a sale: a staff purchase, or a regular one with a price or modifier."""
    return F.expr("pdisc = 1 OR (pdisc = 0 AND (price <> 0 OR dorder_upref <> ''))")


def join_tickets_to_orders(
    feeds: Feeds,
    tickets: DataFrame,
    order_lines: DataFrame,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Join tickets to their chargeable order lines.

    Tickets with no order lines are treated as top-ups and filled with ``TOP_UP_PLU`` and any ``defaults``.
    Tickets with only free lines are dropped.
    """
    joined = merge_join(
        tickets,
        order_lines,
        feeds.key(*ORDER_KEY),
        matched=MATCHED,
        skewed=feeds.skewed(ORDER_LINES),
    )
    filtered = joined.filter(~F.col(MATCHED) | is_chargeable())
    return fill_unmatched(filtered, {"plu": TOP_UP_PLU, **(defaults or {})}).drop(
        MATCHED
    )


def clear_free_line_details(order_lines: DataFrame) -> DataFrame:
    """Null out item columns of free lines before the shuffle. ``join_tickets_to_orders`` only needs their keys."""
    flagged = order_lines.withColumn("_charged", is_chargeable())
    masked_columns = {
        name: F.when(F.col("_charged"), F.col(name)) for name in ORDERED_ITEM_COLUMNS
    }
    return flagged.withColumns(masked_columns).drop("_charged")


def fill_top_up_prices(lines: DataFrame) -> DataFrame:
    """Use the receipt line's net price for top-ups, which have no order price."""
    is_top_up = F.col("plu") == TOP_UP_PLU
    return lines.withColumn(
        "price",
        F.when(is_top_up, F.col("stdetail_net_price")).otherwise(F.col("price")),
    )


def zero_free_modifiers(lines: DataFrame) -> DataFrame:
    """Set the net price of free modifiers to 0 to avoid double counting the product they modify."""
    net_price_expr = "if(dorder_upref <> '' AND price = 0, 0, stdetail_net_price)"
    return lines.withColumn("stdetail_net_price", F.expr(net_price_expr))


def order_line_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Left join chargeable order lines to tickets. Lines with no receipt number were prepared but never billed."""
    feeds = open_feeds(spark, source)
    order_lines = feeds.valid(ORDER_LINES).filter(is_chargeable())
    return merge_join(
        order_lines,
        feeds.valid(TICKETS, *TICKET_COLUMNS),
        ORDER_KEY,
        skewed=feeds.skewed(TICKETS),
    )


def ticket_order_outer_join(spark: SparkSession, source: str) -> DataFrame:
    """Full outer join tickets and order lines, recording each row's match status in ``side``."""
    feeds = open_feeds(spark, source)
    tickets = feeds.valid(TICKETS, *TICKET_COLUMNS).withColumn(
        "side", F.lit("ticket_only")
    )
    order_lines = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS, "order_idx", "qty")
    joined = merge_join(
        tickets,
        order_lines.withColumn("side", F.lit("order_only")),
        ORDER_KEY,
        "outer",
        matched=MATCHED,
        skewed=feeds.skewed(TICKETS, ORDER_LINES),
    )
    match_status = F.when(F.col(MATCHED), "both").otherwise(F.col("side")).alias("side")
    return joined.select(
        match_status, *TICKET_COLUMNS, *ORDERED_ITEM_COLUMNS, "order_idx", "qty"
    )
