"""Tests that streaming results match batch results regardless of batching, arrival order and restarts."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, connect
from tests.support.frames import row_counts
from tests.support.messy import build_messy_source
from tests.support.source import format_timestamp
from tests.support.stops import stop_at
from tillhouse import tables
from tillhouse.definitions import build_sql_statement
from tillhouse.sinks.steps import DayLog, StepLog
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.arrivals import FILES_PER_BATCH_SETTING
from tillhouse.sources.feed_layouts import HEADERS, LINES, PAYMENT_TYPES, PAYMENTS
from tillhouse.streaming.appends import label_new_payments, load_new_line_files
from tillhouse.streaming.distinct import pass_on_new_tickets
from tillhouse.streaming.matching import match_new_orders
from tillhouse.streaming.totals import update_daily_branch_totals, update_till_activity

STATELESS_JOBS = {
    load_new_line_files: "landed_lines",
    label_new_payments: "labelled_payments",
}
STATEFUL_JOBS = {
    pass_on_new_tickets: "distinct_tickets",
    match_new_orders: "matched_orders",
    update_daily_branch_totals: "daily_branch_totals",
    update_till_activity: "till_activity",
}
NUM_BATCHES = 3


@pytest.fixture(scope="module")
def whole(tmp_path_factory):
    return build_messy_source(tmp_path_factory.mktemp("whole"), seed=2).folder


def deliver_batch(source_dir: Path, landing_dir: Path, batch_index: int) -> None:
    """Write one random batch of every table, backdating file modification times by a further month per batch."""
    for table in source_dir.iterdir():
        rows = pq.read_table(table)
        row_indices = random.Random(0).sample(range(len(rows)), len(rows))[
            batch_index::NUM_BATCHES
        ]
        is_master = table.stem == PAYMENT_TYPES.name
        file = (
            landing_dir / table.name / f"part-{0 if is_master else batch_index}.parquet"
        )
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows if is_master else rows.take(row_indices), file)
        os.utime(file, (0, file.stat().st_mtime - batch_index * 30 * 86_400))


@pytest.mark.parametrize(
    "job", STATELESS_JOBS | STATEFUL_JOBS, ids=lambda job: job.__name__
)
def test_batching_and_restarts_do_not_change_the_result(
    spark, whole, tmp_path, output, setting, job
):
    setting(FILES_PER_BATCH_SETTING, 1)
    landing_dir = tmp_path / "arrived"
    deliver_batch(whole, landing_dir, 0)
    job(spark, str(landing_dir), output)
    for batch_index in range(1, NUM_BATCHES):
        deliver_batch(whole, landing_dir, batch_index)
    if job in STATEFUL_JOBS:
        with stop_at(
            DayLog if job is update_till_activity else StepLog,
            "write",
            call=2,
            after=True,
        ):
            job(spark, str(landing_dir), output)
    else:
        job(spark, str(landing_dir), output)
    result = job(spark, str(landing_dir), output).toArrow()
    assert_same_rows(
        connect(whole),
        result,
        build_sql_statement((STATELESS_JOBS | STATEFUL_JOBS)[job]),
    )


def test_correction_retracts_totals_for_previous_date_and_branch(spark, source, output):
    source.add(HEADERS, {"st_net_price": "0.1"})
    update_daily_branch_totals(spark, source.path, output)
    source.add(
        HEADERS,
        {
            "st_branch_id": None,
            "st_transaction_date": format_timestamp(6),
            "st_receiveon": format_timestamp(7),
        },
    )
    assert row_counts(update_daily_branch_totals(spark, source.path, output)) == {
        (None, date(2020, 1, 6), 1, 1, 1, 1): 1
    }


def test_rejected_records_are_quarantined_once(spark, source, output):
    source.add(PAYMENTS, {"seq": "first"})
    source.land({"path": f"pos/a_{LINES.name}_1.txt", "content": b"h\nshort"})
    for job in [*STATELESS_JOBS] * 2:
        assert job(spark, source.path, output).isEmpty()
    warehouse = Warehouse(spark, output)
    assert row_counts(
        warehouse.read(tables.get_rejected_rows_table(tables.LABELLED_PAYMENTS)),
        "bad_value",
    ) == {("first",): 1}
    assert row_counts(
        warehouse.read(tables.get_rejected_lines_table(tables.LANDED_LINES)), "line"
    ) == {("short",): 1}
