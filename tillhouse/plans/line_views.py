"""Narrow views of the receipt lines, for validating individual joins between feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.amounts import decimals_to_double
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import merge_join
from tillhouse.plans.orders import (
    ORDER_LINE_COLUMNS,
    ORDERED_ITEM_COLUMNS,
    TICKET_COLUMNS,
    fill_top_up_prices,
    join_tickets_to_orders,
)
from tillhouse.plans.receipts import (
    HEADER_CALENDAR,
    read_headers_with_branch,
    with_header_calendar,
)
from tillhouse.plans.sales_facts import LINE_KEY
from tillhouse.sources.feed_layouts import (
    HEADERS,
    ITEMS,
    LINES,
    ORDER_KEY,
    ORDER_LINES,
    RECEIPT_KEY,
    TICKETS,
)
from tillhouse.sources.feeds import open_feeds

_LINE_MEASURES = ("stdetail_qty", "stdetail_net_price")


def detail_item_fact(spark: SparkSession, source: str) -> DataFrame:
    """Enrich receipt lines with their header's calendar columns and branch, then join the item master."""
    feeds = open_feeds(spark, source)
    headers = read_headers_with_branch(feeds, "st_transaction_date")
    lines = with_header_calendar(
        merge_join(
            feeds.valid(LINES), headers, RECEIPT_KEY, skewed=feeds.skewed(HEADERS)
        )
    )
    lines = lines.select(
        *LINES.columns, "st_transaction_date", *HEADER_CALENDAR, "branch_id"
    )
    return merge_join(lines, feeds.valid(ITEMS), "plu")


def detail_ticket_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join receipt lines to their tickets, then to all order lines of those tickets."""
    feeds = open_feeds(spark, source).joinable_to(LINES, HEADERS, TICKETS, ORDER_LINES)
    lines = feeds.valid(
        LINES, *LINE_KEY, *_LINE_MEASURES, "plu", "micros_transaction_number"
    )
    order_lines = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS, "order_idx", "qty")

    joined = merge_join(
        lines,
        read_headers_with_branch(feeds),
        RECEIPT_KEY,
        skewed=feeds.skewed(HEADERS),
    )
    joined = merge_join(
        joined,
        feeds.valid(TICKETS, *TICKET_COLUMNS),
        RECEIPT_KEY,
        skewed=feeds.skewed(TICKETS),
    )
    joined = merge_join(
        joined, order_lines, ORDER_KEY, skewed=feeds.skewed(ORDER_LINES)
    )
    ticket_columns = [name for name in TICKET_COLUMNS if name != RECEIPT_KEY]
    return joined.select(
        *LINE_KEY,
        *_LINE_MEASURES,
        *ticket_columns,
        *ORDERED_ITEM_COLUMNS,
        "order_idx",
        "qty"
    )


def ticket_detail_right_join(spark: SparkSession, source: str) -> DataFrame:
    """Right join tickets to receipt lines. On a match, the ticket's check number overwrites the line's."""
    feeds = open_feeds(spark, source).joinable_to(LINES, TICKETS)
    tickets = feeds.valid(TICKETS, *TICKET_COLUMNS)
    lines = feeds.valid(
        LINES, *LINE_KEY, "plu", *_LINE_MEASURES, "micros_transaction_number"
    )
    return merge_join(
        tickets,
        lines,
        RECEIPT_KEY,
        "right",
        matched="has_ticket",
        skewed=feeds.skewed(TICKETS),
    )


def net_price_check(spark: SparkSession, source: str) -> DataFrame:
    """Return receipt line and order line pairs whose prices match, or whose lower net price has an extra discount."""
    feeds = open_feeds(spark, source).joinable_to(LINES, ORDER_LINES)
    tickets = feeds.valid(TICKETS, RECEIPT_KEY, *ORDER_KEY)
    order_lines = feeds.valid(
        ORDER_LINES, *ORDER_KEY, "plu", "pdisc", "dorder_upref", exact=["price"]
    )
    orders = join_tickets_to_orders(
        feeds, tickets, order_lines.filter(is_non_empty("plu"))
    )
    lines = feeds.valid(
        LINES, *LINE_KEY, "plu", "stdetail_extradisc_amt", exact=["stdetail_net_price"]
    )

    joined = fill_top_up_prices(
        merge_join(lines, orders, [RECEIPT_KEY, "plu"], "inner")
    )
    reconciled = joined.filter(
        "stdetail_net_price = price OR (stdetail_net_price < price AND stdetail_extradisc_amt <> 0"
        " AND stdetail_net_price <> 0 AND price <> 0)"
    )
    return decimals_to_double(
        reconciled.select(
            *LINE_KEY,
            "plu",
            "order_id",
            "stdetail_net_price",
            "stdetail_extradisc_amt",
            "price"
        )
    )
