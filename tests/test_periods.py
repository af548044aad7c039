"""Test that period loads produce the same table regardless of load order, reruns or interruptions."""

import pytest

from tests.support.compare import connect
from tests.support.frames import row_counts
from tests.support.messy import build_messy_source
from tests.support.source import FIRST, SECOND, THIRD, export, format_timestamp
from tests.support.stops import stop_at
from tillhouse import tables
from tillhouse.jobs.restatement import restate_sales_fact
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import HEADERS, LINES, ORDER_LINES, TICKETS

LATEST = {("R1", 2.0, "2"): 1, ("R2", 6.0, "1"): 1, ("R3", 7.0, "1"): 1}


@pytest.fixture
def corrected(source):
    """Return the path to a source with multiple versions of each header.

    R1 has a correction followed by a redelivered stale version, R2 has a tie broken by the raw fields,
    and R3 has an invalid correction.
    """
    february = "2020/02/01 00:00:00.000000000"
    source.add(HEADERS, {}, {"transaction_number": "R2", "st_net_price": "5"})
    updates = [
        (
            SECOND,
            {
                "st_net_price": "2",
                "st_receiveon": format_timestamp(12),
                "st_transaction_date": february,
            },
        ),
        (SECOND, {"transaction_number": "R2", "st_net_price": "6"}),
        (SECOND, {"transaction_number": "R3", "st_net_price": "7"}),
        (THIRD, {}),
        (THIRD, {"transaction_number": "R2", "st_net_price": "4"}),
        (
            THIRD,
            {
                "transaction_number": "R3",
                "st_net_price": "bad",
                "st_receiveon": format_timestamp(22),
            },
        ),
    ]
    source.add(
        HEADERS,
        *[row | {"extract_date": extract_date} for extract_date, row in updates]
    )
    return source.path


def receipts(df):
    return row_counts(df, "transaction_number", "st_net_price", "st_month")


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    source = build_messy_source(tmp_path_factory.mktemp("messy"), seed=3)
    source.add(
        ORDER_LINES,
        *[{"order_id": str(order_id), "extract_date": THIRD} for order_id in range(6)]
    )
    return source.path


def test_restatement_resumes_and_joins_late_arriving_records(spark, source, output):
    assert restate_sales_fact(spark, source.path, output).isEmpty()
    source.add(LINES, {}, {"transaction_number": "R2"})
    source.add(TICKETS, {})
    restate_sales_fact(spark, source.path, output)

    source.add(ORDER_LINES, {"extract_date": SECOND})
    source.add(HEADERS, {"extract_date": THIRD})
    with stop_at(Warehouse, "replace_partitions", call=3, after=True):
        restate_sales_fact(spark, source.path, output)
    report_df = restate_sales_fact(spark, source.path, output)
    assert row_counts(report_df) == {
        (FIRST, None, 2, 0, 2, 2.0): 1,
        (SECOND, None, 1, 1, 1, 0.0): 1,
        (THIRD, None, 0, 1, 1, -1.0): 1,
        (THIRD, FIRST.replace(day=5), 1, 0, 1, 1.0): 1,
    }
    fact_df = Warehouse(spark, output).read(tables.RESTATED_SALES_FACT)
    assert row_counts(fact_df, "transaction_number", "st_year", "price") == {
        ("R1", "2020", 1.0): 1,
        ("R2", None, None): 1,
    }
    assert (
        restate_sales_fact(spark, source.path, output).inputFiles()
        == report_df.inputFiles()
    )
