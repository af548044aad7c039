"""Test fact table business rules and load output on handwritten receipts."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import connect
from tests.support.frames import row_counts
from tillhouse.jobs import feeds
from tillhouse.plans import line_views, sales_facts
from tillhouse.sources.feed_layouts import (
    HEADERS,
    LINES,
    ORDER_LINES,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TICKETS,
)
from tillhouse.sources.feeds import open_feeds


def test_later_feeds_overwrite_line_columns_even_with_null(spark, source):
    source.add(
        LINES,
        *[{"plu": plu, "micros_transaction_number": "M1"} for plu in ("SCCRM01", "P2")],
    )
    source.add(HEADERS, {"st_branch_id": "unlisted"})
    source.add(TICKETS, {"micros_transaction_number": None})
    source.add(SERVICE_TYPES, {"sales_date": "2020-01-04"})
    source.add(STAFF_DISCOUNTS, {"plu": "SCCRM01"}, {"plu": "P2"})
    fact_df = sales_facts.sales_detail_fact(open_feeds(spark, source.path))
    assert row_counts(
        fact_df,
        "plu",
        "micros_transaction_number",
        "branch_id",
        "sales_date",
        "part_disc",
    ) == {
        ("SCCRM01", None, "001", date(2020, 1, 4), True): 1,
        ("P2", "M1", None, date(2020, 1, 4), False): 1,
    }


def test_merged_duplicates_share_modifier_and_free_line_has_zero_price(spark, source):
    source.add(LINES, {"stdetail_net_price": "30"})
    source.add(TICKETS, {})
    source.add(
        ORDER_LINES,
        {"price": "30", "dorder_ordertxt": "hot"},
        {"price": "0", "dorder_upref": "SOY"},
    )
    fact_df = sales_facts.build_merged_sales_detail_fact(open_feeds(spark, source.path))
    assert row_counts(
        fact_df, "dorder_upref", "dorder_ordertxt", "stdetail_net_price"
    ) == {
        ("SOY", "hot", 30.0): 1,
        ("SOY", "hot", 0.0): 1,
    }


def test_prices_are_compared_as_exact_decimals(spark, source):
    large_price = "100000000000000.000000000"
    cases = [
        ("0", "0", "0"),
        ("5", "5.0", "0"),
        ("4", "5", "1"),
        ("4", "5", "0"),
        ("6", "5", "1"),
        ("0", "5", "1"),
    ]
    for number, (net_price, price, extra_discount) in enumerate(
        [*cases, (large_price + "1", large_price + "2", "0")]
    ):
        source.add(
            LINES,
            {
                "plu": f"P{number}",
                "stdetail_net_price": net_price,
                "stdetail_extradisc_amt": extra_discount,
            },
        )
        source.add(ORDER_LINES, {"plu": f"P{number}", "price": price, "pdisc": "1"})
    source.add(TICKETS, {})
    assert set(row_counts(line_views.net_price_check(spark, source.path), "plu")) == {
        ("P0",),
        ("P1",),
        ("P2",),
    }


def test_exported_records_round_trip_unchanged(spark, source, output):
    texts = [None, "", " it's ", '"\\', "None", "two\r\nlines ", "🎂\x00"]
    source.add(
        ORDER_LINES,
        *[
            {"dorder_ordertxt": text, "order_id": "9" * 18, "plu": "007"}
            for text in texts
        ],
    )
    records_df = feeds.export_order_records(spark, source.path, output)
    assert row_counts(records_df, "dorder_ordertxt", "order_id", "plu") == {
        (text, 10**18 - 1, "007"): 1 for text in texts
    }
