"""Test that sketches stay within their error bounds, measured against exact counts."""

import math
import random

import pytest

from tests.support.compare import connect
from tests.support.messy import build_messy_source
from tests.support.source import Source
from tillhouse.analytics import sketches
from tillhouse.definitions import build_sql_statement
from tillhouse.sources.feed_layouts import HEADERS, ORDER_LINES


@pytest.fixture(scope="module", params=["sample", "messy", "empty", "crowded"])
def tables(request, data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    if request.param == "messy":
        return build_messy_source(folder, seed=3).path
    source, rng = Source(folder), random.Random(0)
    if request.param == "crowded":
        # More distinct values in one group than any sketch can hold exactly.
        numbers = [str(number) for number in range(40_000)]
        source.add(
            HEADERS,
            *[
                {"transaction_number": n, "st_customer_id": n, "st_net_price": n}
                for n in numbers
            ],
        )
        source.add(
            ORDER_LINES,
            *[
                {"plu": rng.choice([n, n, str(int(rng.expovariate(0.2)))])}
                for n in numbers
            ],
        )
    return source.path


def run_exact_query(source_path, definition, query):
    return (
        connect(source_path)
        .sql(query.format(f"({build_sql_statement(definition)})"))
        .fetchall()
    )


def test_distinct_customers(spark, tables):
    exact = run_exact_query(
        tables,
        "valid_headers",
        """SELECT st_branch_id, date_trunc('month', st_transaction_date)::DATE AS month, count(*),
            count(DISTINCT st_customer_id)
        FROM {} WHERE st_customer_id <> '' AND st_branch_id <> ''
        GROUP BY ROLLUP (st_branch_id, month) HAVING count(*) > 0""",
    )
    approx = {
        (row.st_branch_id, row.month): row
        for row in sketches.approx_distinct_customers(spark, tables).collect()
    }
    assert len(approx) == len(exact)
    for branch, month, row_count, customer_count in exact:
        row = approx[branch, month]
        assert (row.level, row.header_rows) == (
            "branch_month" if month else "branch" if branch else "chain",
            row_count,
        )
        assert abs(row.customers - customer_count) <= max(2, 0.1 * customer_count)


def test_receipt_quantiles(spark, tables):
    query = "SELECT st_branch_id, list_sort(list(st_net_price)) FROM {} WHERE st_flag_return = 0 GROUP BY ALL"
    exact = dict(run_exact_query(tables, "current_headers", query))
    approx = sketches.approx_receipt_quantiles(spark, tables).collect()
    assert {row.st_branch_id: row.receipts for row in approx} == {
        branch: len(prices) for branch, prices in exact.items()
    }
    for branch, receipt_count, *estimates in approx:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * receipt_count)
            max_rank = math.ceil((quantile + 0.005) * receipt_count)
            assert estimate in map(
                float, exact[branch][max(min_rank, 1) - 1 : max_rank]
            )


def test_frequent_order_values(spark, tables):
    approx = sketches.approx_frequent_order_values(spark, tables).collect()
    for field in ("branch_id", "plu", "dorder_upref"):
        query = f"SELECT {field}, count(*) FROM {{}} WHERE {field} <> '' GROUP BY ALL"
        exact = dict(run_exact_query(tables, "valid_order_lines", query))
        total = sum(exact.values())
        reported = {row.value: row for row in approx if row.field == field}
        assert {
            value for value, row_count in exact.items() if row_count >= 0.02 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.total_rows == total and exact[value] >= 0.01 * total
            assert abs(row.estimated_rows - exact[value]) <= 0.005 * total
