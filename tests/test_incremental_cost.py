"""Incremental loads shuffle and rewrite little of a large history, and no feed is shuffled by branch."""

import re
import uuid

import pytest

from tests.support.frames import row_counts
from tests.support.source import SECOND, format_timestamp
from tillhouse.jobs.restatement import restate_sales_fact
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.sales_facts import probe_line_join_skew
from tillhouse.scratch import Workspace
from tillhouse.sources.feed_layouts import HEADERS, LINES, ORDER_LINES, TICKETS
from tillhouse.sources.feeds import open_feeds
from tillhouse.streaming.matching import match_new_orders
from tillhouse.streaming.totals import update_daily_branch_totals

HISTORY = [
    {"transaction_number": uuid.UUID(int=i * 7**40 % 2**128).hex} for i in range(5000)
]


def get_app_metrics(spark):
    """Return the application's cumulative shuffle write bytes and SQL query count."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    queries = spark._jsparkSession.sharedState().statusStore().executionsList()
    shuffle_bytes = context.statusStore().executorList(True).head().totalShuffleWrite()
    return shuffle_bytes, 0 if queries.isEmpty() else queries.last().executionId() + 1


def measure_shuffle_bytes(spark, job, *args):
    bytes_before, _ = get_app_metrics(spark)
    job(spark, *args)
    return get_app_metrics(spark)[0] - bytes_before


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("if(id = 0, NULL, id div 2) AS key", "id")
    with Workspace(spark) as workspace:
        key_filter = KeyFilter(df.filter("id % 500 = 0"), ["key"], workspace)
        included = row_counts(key_filter.passing(df))
        excluded = row_counts(key_filter.held_back(df))
    assert included + excluded == row_counts(df)
    assert (
        row_counts(df.filter("key % 250 = 0 AND id > 1 OR key IS NULL")) <= included
        and included.total() < 210
    )


@pytest.mark.parametrize(
    "job, feed", [(update_daily_branch_totals, HEADERS), (restate_sales_fact, LINES)]
)
def test_incremental_load_does_not_shuffle_history(
    spark, source, output, setting, job, feed
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    source.add(feed, *HISTORY)
    initial_shuffle_bytes = measure_shuffle_bytes(spark, job, source.path, output)
    source.add(feed, {"extract_date": SECOND})
    assert (
        measure_shuffle_bytes(spark, job, source.path, output)
        < initial_shuffle_bytes / 20
    )


def test_running_totals_rewrite_only_changed_days(spark, source, output):
    source.add(HEADERS, {})
    files_before = set(
        update_daily_branch_totals(spark, source.path, output).inputFiles()
    )
    source.add(
        HEADERS,
        {"transaction_number": "R2", "st_transaction_date": format_timestamp(6)},
    )
    assert files_before < set(
        update_daily_branch_totals(spark, source.path, output).inputFiles()
    )


def test_order_matching_prunes_unrelated_date_partitions(
    spark, source, tmp_path, output
):
    source.add(TICKETS, {}, {"sales_date": format_timestamp(6)})
    match_new_orders(spark, source.path, output)
    (other_day_file,) = tmp_path.rglob("sales_date=2020-01-06/*/part-*")
    other_day_file.write_text("corrupted by the test")
    source.add(ORDER_LINES, {})
    assert match_new_orders(spark, source.path, output).count() == 1


def test_skew_probe_checks_hot_keys_and_blank_receipts_in_one_query(spark, source):
    _, queries_before = get_app_metrics(spark)
    assert not probe_line_join_skew(open_feeds(spark, source.path)).skewed(TICKETS)
    assert get_app_metrics(spark)[1] == queries_before + 1
