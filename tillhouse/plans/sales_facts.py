"""Sales fact tables: receipt lines enriched with header, order, service type and staff discount data.

When a fact's output is deduplicated, every input joined to the lines is deduplicated first, so that redelivered
records do not fan out. Calendar columns are added last to keep them out of the shuffles.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.operators.duplicates import fill_blanks_from_group
from tillhouse.operators.joins import merge_join
from tillhouse.plans.orders import (
    ORDER_LINE_COLUMNS,
    TICKET_COLUMNS,
    fill_top_up_prices,
    join_tickets_to_orders,
    clear_free_line_details,
    zero_free_modifiers,
)
from tillhouse.plans.receipts import (
    DISCOUNT_COLUMNS,
    SERVICE_TYPE_COLUMNS,
    read_headers_with_branch,
    join_discounts,
    join_service,
    read_service_types_with_receipt,
    with_header_calendar,
    with_till_actions,
)
from tillhouse.scratch import materialize
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    LINES,
    ORDER_LINES,
    RECEIPT_KEY,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TICKETS,
    TILL_ACTIONS,
)
from tillhouse.sources.feeds import Feeds

SALES_FEEDS = (
    LINES,
    HEADERS,
    BRANCHES,
    TICKETS,
    ORDER_LINES,
    SERVICE_TYPES,
    TILL_ACTIONS,
    STAFF_DISCOUNTS,
)
LINE_KEY = (RECEIPT_KEY, "stdetail_seq")

_ORDER_TEXT_DEFAULTS = {"dorder_ordertxt": "", "dorder_upref": ""}


def sales_detail_fact(feeds: Feeds, exact: Sequence[str] = ()) -> DataFrame:
    """Build the main sales fact table.

    Rows are deduplicated before the order's received date is dropped, so an order received on two different
    days appears twice. The line amount columns listed in ``exact`` are returned as decimals.
    """
    feeds = probe_line_join_skew(feeds)
    tickets = feeds.valid(TICKETS, *TICKET_COLUMNS)
    order_lines = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS)
    service = with_till_actions(
        feeds, read_service_types_with_receipt(feeds), distinct=True
    )
    discounts = feeds.valid(STAFF_DISCOUNTS, *DISCOUNT_COLUMNS).distinct()

    fact = _join_orders(
        feeds,
        read_lines_with_date_and_branch(feeds, exact),
        _distinct_ticket_orders(feeds, tickets, order_lines),
    )
    fact = join_discounts(feeds, join_service(feeds, fact, service), discounts)
    return with_header_calendar(fact.distinct().drop("dorder_receiveon"))


def sales_detail_fact_export(feeds: Feeds) -> DataFrame:
    """Build the export sales fact, which drops lines with a blank service type and keeps the order's received date.

    Deduplication happens after the order join, so duplicate till actions and discounts still fan out a line.
    """
    feeds = probe_line_join_skew(feeds)
    tickets = feeds.valid(TICKETS, *TICKET_COLUMNS)
    order_lines = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS)
    service = with_till_actions(
        feeds, feeds.valid(SERVICE_TYPES, *SERVICE_TYPE_COLUMNS).distinct()
    )

    orders = _distinct_ticket_orders(feeds, tickets, order_lines, _ORDER_TEXT_DEFAULTS)
    fact = _join_orders(
        feeds, read_lines_with_date_and_branch(feeds), orders
    ).distinct()
    fact = join_service(feeds, fact, service, typed_only=True)
    return with_header_calendar(
        join_discounts(feeds, fact, _read_discounts_by_day(feeds))
    )


def build_merged_sales_detail_fact(feeds: Feeds) -> DataFrame:
    """Build the sales fact with blank modifier and order text filled from other rows of the same receipt line.

    A product and its modifier are separate order lines, so the join repeats the receipt line for each.
    Filling the text columns lets those rows be deduplicated. Rows for free modifiers get a net price of 0.
    """
    feeds = probe_line_join_skew(feeds)
    tickets = feeds.valid(TICKETS, *TICKET_COLUMNS, "receiveon")
    order_lines = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS).filter(
        is_non_empty("plu")
    )
    top_up_defaults = {
        **_ORDER_TEXT_DEFAULTS,
        "pdisc": 0,
        "price": 0,
        "dorder_receiveon": F.col("receiveon"),
    }
    service = with_till_actions(
        feeds, feeds.valid(SERVICE_TYPES, *SERVICE_TYPE_COLUMNS), distinct=True
    )

    # Look up the text values using only the line key and product, so the wide rows are shuffled only once.
    orders = materialize(
        _distinct_ticket_orders(feeds, tickets, order_lines, top_up_defaults)
    )
    join_keys = feeds.key(RECEIPT_KEY, "plu")
    text_columns = list(_ORDER_TEXT_DEFAULTS)
    order_texts = orders.filter(
        is_non_empty("dorder_upref") | is_non_empty("dorder_ordertxt")
    ).select(*join_keys, *text_columns)
    fill_values = merge_join(
        feeds.valid(LINES, *LINE_KEY, "plu"), order_texts, join_keys, "inner"
    )

    fact = fill_top_up_prices(
        _join_orders(feeds, read_lines_with_date_and_branch(feeds), orders)
    )
    fact = fill_blanks_from_group(
        fact,
        ["stdetail_seq"],
        text_columns,
        within=feeds.key(RECEIPT_KEY),
        donors=fill_values,
    )
    fact = join_service(
        feeds, zero_free_modifiers(fact).drop("price"), service, typed_only=True
    )
    fact = join_discounts(feeds, fact, _read_discounts_by_day(feeds).distinct())
    return with_header_calendar(fact.distinct())


def probe_line_join_skew(feeds: Feeds) -> Feeds:
    """Prepare all sales feeds for joining to the receipt lines, probing them together for hot keys."""
    return feeds.joinable_to(LINES, *SALES_FEEDS)


def read_lines_with_date_and_branch(
    feeds: Feeds, exact: Sequence[str] = ()
) -> DataFrame:
    """Read receipt lines joined to each distinct transaction date and branch from their headers.

    The caller is expected to deduplicate the lines later. They are on the preserved side of every join,
    where Spark can split skewed partitions.
    """
    headers = read_headers_with_branch(feeds, "st_transaction_date").distinct()
    return merge_join(
        feeds.valid(LINES, exact=exact),
        headers,
        feeds.key(RECEIPT_KEY),
        skewed=feeds.skewed(HEADERS),
    )


def _distinct_ticket_orders(
    feeds: Feeds,
    tickets: DataFrame,
    order_lines: DataFrame,
    defaults: Mapping[str, Any] | None = None,
) -> DataFrame:
    return join_tickets_to_orders(
        feeds,
        tickets.distinct(),
        clear_free_line_details(order_lines).distinct(),
        defaults,
    )


def _join_orders(feeds: Feeds, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join receipt lines to orders by receipt and product."""
    return merge_join(
        lines,
        orders,
        feeds.key(RECEIPT_KEY, "plu"),
        skewed=feeds.skewed(TICKETS, ORDER_LINES),
    )


def _read_discounts_by_day(feeds: Feeds) -> DataFrame:
    return feeds.valid(STAFF_DISCOUNTS, *DISCOUNT_COLUMNS).withColumn(
        "copy_date", F.to_date("copy_date")
    )
