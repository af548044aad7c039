"""Test the payment facts, export and receipt summary on synthetic receipts."""

from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest

from tests.support.compare import connect
from tests.support.frames import row_counts
from tests.support.messy import build_messy_source
from tillhouse.analytics.allocation import tender_sales_by_product_group
from tillhouse.definitions import build_sql_statement
from tillhouse.plans import orders
from tillhouse.sources.feed_layouts import (
    LINES,
    ORDER_LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    PRICE_LIST,
    TICKETS,
)

R2 = {"transaction_number": "R2"}
R3 = {"transaction_number": "R3"}


@pytest.fixture
def paid(source):
    """Return a source with payments for two receipts.

    R1 has a cash payment, a zero-amount payment and a tender with a blank type. R2 has only an unknown tender.
    """
    source.add(
        PAYMENT_TYPES, {"card_code": None}, {"payment_types": "1", "paid_types": " "}
    )
    source.add(
        PAYMENTS,
        {"paid_paid_amount": "9"},
        {"paid_paid_amount": "0"},
        {"payment_types": "1"},
    )
    source.add(PAYMENTS, R2 | {"payment_types": "7", "paid_paid_amount": "0"})
    source.add(LINES, {}, {"stdetail_seq": "1", "plu": "P2"})
    return source


def test_preserves_unbilled_order_lines(spark, source):
    source.add(ORDER_LINES, {}, {"order_id": "1"}, {"order_id": "2", "price": "0"})
    source.add(TICKETS, {}, R2)
    actual = row_counts(
        orders.order_line_tickets(spark, source.path), "order_id", "transaction_number"
    )
    assert actual == {(0, "R1"): 1, (0, "R2"): 1, (1, None): 1}


def test_payment_is_prorated_by_net_price_or_left_unallocated(spark, source):
    def make_line(seq, plu, net_price, **overrides):
        return {
            "stdetail_seq": str(seq),
            "plu": plu,
            "stdetail_net_price": net_price,
            **overrides,
        }

    source.add(
        PRICE_LIST, {"item_burui": "G2"}, {"item_burui": "G1"}, {"item_burui": ""}
    )
    source.add(PRICE_LIST, {"plu": "", "item_burui": "G9"})
    source.add(
        PAYMENTS,
        {"paid_paid_amount": "4"},
        {"seq": "1", "paid_paid_amount": "6"},
        R2,
        R3,
    )
    source.add(
        LINES, make_line(0, "P1", "3"), make_line(1, "P1", "3"), make_line(2, "", "-2")
    )
    source.add(
        LINES,
        make_line(0, "P1", "0.1", **R2),
        make_line(1, "P2", "-0.10", **R2),
        R3 | {"stdetail_flag_void": "1"},
    )
    assert row_counts(
        tender_sales_by_product_group(spark, source.path),
        "allocation",
        "item_burui",
        "payments",
        "amount",
    ) == {
        ("shared", "G1", 2, 15.0): 1,
        ("shared", None, 2, -5.0): 1,
        ("zero_total", None, 1, 1.0): 1,
        ("no_lines", None, 1, 1.0): 1,
    }


def test_payment_allocation_matches_exact_fractions_on_messy_data(spark, tmp_path):
    source = build_messy_source(tmp_path, seed=4).path

    def fetch_rows(query_name, columns, condition="true"):
        return (
            connect(source)
            .sql(build_sql_statement(query_name))
            .filter(condition)
            .select(columns)
            .fetchall()
        )

    group_by_plu = dict(
        sorted(
            fetch_rows(
                "valid_items", "plu, item_burui", "plu <> '' AND item_burui <> ''"
            ),
            reverse=True,
        )
    )
    net_sales = defaultdict(Counter)
    payment_counts = Counter()
    amounts = Counter()
    lines = fetch_rows(
        "current_lines",
        "transaction_number, plu, stdetail_net_price",
        "stdetail_flag_void = 0",
    )
    for receipt, plu, net in lines:
        net_sales[receipt][group_by_plu.get(plu)] += Fraction(net)
    for receipt, tender, paid_amount in fetch_rows(
        "current_payments", "transaction_number, payment_types, paid_paid_amount"
    ):
        unallocated = {("zero_total" if net_sales[receipt] else "no_lines", None): 1}
        total = net_sales[receipt].total()
        shares = (
            {
                ("shared", group): net / total
                for group, net in net_sales[receipt].items()
            }
            if total
            else unallocated
        )
        for key, share in shares.items():
            payment_counts[tender, *key] += 1
            amounts[tender, *key] += share * Fraction(paid_amount)

    actual = tender_sales_by_product_group(spark, source).collect()
    assert {
        (row.payment_types, row.allocation, row.item_burui): row[-2:] for row in actual
    } == {
        key: (
            payment_counts[key],
            pytest.approx(float(amounts[key]), rel=1e-12, abs=1e-7),
        )
        for key in payment_counts
    }
