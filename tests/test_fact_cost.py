"""Test that fact builds validate each feed once and minimise shuffles, sorts and aggregations of wide rows."""

import re
from contextlib import ExitStack
from datetime import date

import pytest

from tests.support.frames import row_counts
from tests.support.source import FIRST, export, raw_line
from tillhouse.analytics.audits import duplicate_fact_keys
from tillhouse.jobs.restatement import restate_sales_fact
from tillhouse.plans import sales_facts
from tillhouse.scratch import Workspace
from tillhouse.session import bounded_tasks
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import (
    LINES,
    TICKETS,
)
from tillhouse.sources.feeds import open_feeds

# A synthetic mix of valid lines and lines with malformed fields.
MIXED_LINES = (
    {},
    {},
    {"stdetail_qty": " 1.0000000001 "},
    {"stdetail_seq": "x"},
    {"stdetail_price": None, "plu": None},
)
PARTITION_SIZE_CONFIGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


@pytest.fixture
def written(monkeypatch):
    """Record each DataFrame a job writes to its tables, along with its input files."""
    writes = []
    original_overwrite = Warehouse._overwrite

    def record_overwrite(warehouse, table, df, *args, **kwargs):
        writes.append((df, df.inputFiles()))
        original_overwrite(warehouse, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "_overwrite", record_overwrite)
    return writes


def count_feed_readers(feed, writes):
    return sum(
        any(f"/{feed.name}.parquet/" in file for file in files) for _, files in writes
    )


def get_final_plan(df, capsys):
    """Return the final physical plan from the last time ``df`` was collected."""
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def sorts_lines(spark, source, setting, capsys):
    """Return a function that checks whether a fact uses a sort-merge join for a receipt present in every feed."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    for feed in sales_facts.SALES_FEEDS:
        source.add(feed, {})

    def uses_sort_merge_join(build_fact):
        fact_df = build_fact(open_feeds(spark, source.path))
        assert len(fact_df.collect()) == 1
        return "SortMergeJoin" in get_final_plan(fact_df, capsys)

    return uses_sort_merge_join


def test_stored_feeds_return_same_valid_and_rejected_rows(spark, source):
    source.add(LINES, *MIXED_LINES)
    feeds = open_feeds(spark, source.path)
    exact_columns = ["stdetail_qty"]
    with Workspace(spark) as workspace:
        stored_feeds = feeds.stored(workspace, LINES, exact=exact_columns)
        for decimal_columns in ([], exact_columns, ["stdetail_price"]):
            assert row_counts(
                stored_feeds.valid(LINES, exact=decimal_columns)
            ) == row_counts(feeds.valid(LINES, exact=decimal_columns))
        assert row_counts(stored_feeds.rejected(LINES)) == row_counts(
            feeds.rejected(LINES)
        )


def test_extract_file_lines_are_not_revalidated(spark, tmp_path, capsys):
    # The invalid and truncated lines are synthetic test data.
    export(
        tmp_path,
        FIRST,
        LINES.name,
        raw_line(LINES),
        raw_line(LINES, stdetail_seq="x"),
        b"R1|1",
    )
    lines_df = open_feeds(spark, str(tmp_path)).valid(LINES, "transaction_number")
    assert row_counts(lines_df) == {("R1",): 1}
    assert "RLIKE" not in get_final_plan(lines_df, capsys)


def test_shuffle_partitions_scale_with_feed_size_unless_explicitly_configured(
    spark, source, monkeypatch
):
    session = spark.newSession()
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr("tillhouse.sources.feeds.PARQUET_BYTES_PER_PARTITION", 100)
    duplicate_fact_keys(session, source.path)
    initial_partitions = int(session.conf.get(partitions_key))
    source.add(LINES, *[{"transaction_number": f"R{number}"} for number in range(5000)])
    open_feeds(session, source.path).raw(LINES)
    assert int(session.conf.get(partitions_key)) > initial_partitions
    session.conf.set(partitions_key, "3")
    open_feeds(session, source.path).raw(LINES)
    assert session.conf.get(partitions_key) == "3"


def test_screened_feeds_return_same_valid_and_rejected_rows(spark, source):
    source.add(LINES, *MIXED_LINES)
    source.add(LINES, *reversed(MIXED_LINES))
    feeds = open_feeds(spark, source.path)
    with Workspace(spark) as workspace:
        screened_feeds = feeds.screened(workspace, LINES, TICKETS)
        assert row_counts(screened_feeds.valid(LINES)) == row_counts(feeds.valid(LINES))
        assert row_counts(screened_feeds.rejected(LINES, TICKETS)) == row_counts(
            feeds.rejected(LINES, TICKETS)
        )


def test_restatement_reuses_validation_results_for_quarantine(spark, source, written):
    source.add(LINES, *MIXED_LINES)
    assert row_counts(
        restate_sales_fact(spark, source.path), "rows_added", "rows_removed", "receipts"
    ) == {(2, 0, 1): 1}
    assert count_feed_readers(LINES, written) == 0


def test_per_extract_fact_avoids_sort_merge_join(sorts_lines):
    assert not sorts_lines(
        lambda feeds: sales_facts.sales_detail_fact(feeds.per_extract())
    )


def test_exported_fact_avoids_sort_merge_join(sorts_lines):
    assert not sorts_lines(sales_facts.sales_detail_fact_export)


def test_receipt_lines_are_shuffled_once_for_the_merged_fact(
    spark, source, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    sales_facts.build_merged_sales_detail_fact(open_feeds(spark, source.path)).explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*stdetail_item_description", capsys.readouterr().out
            )
        )
        == 1
    )


def test_restatement_builds_fact_with_capped_partition_sizes(
    spark, source, setting, monkeypatch
):
    partition_sizes = []

    def record_partition_sizes(feeds):
        partition_sizes.extend(spark.conf.get(key) for key in PARTITION_SIZE_CONFIGS)
        return sales_facts.sales_detail_fact(feeds)

    monkeypatch.setattr(
        "tillhouse.jobs.restatement.sales_detail_fact", record_partition_sizes
    )
    for key in PARTITION_SIZE_CONFIGS:
        setting(key, "1g")
    source.add(LINES, {})
    restate_sales_fact(spark, source.path)
    assert partition_sizes == [str(16 * 2**20)] * 2


@pytest.mark.parametrize("large", ["134217728", "134217728b", "128MB", "1g"])
def test_partition_sizes_are_restored_after_last_load_even_on_failure(
    spark, setting, large
):
    for key, size in zip(PARTITION_SIZE_CONFIGS, [large, "64k"]):
        setting(key, size)
    with pytest.raises(InterruptedError), ExitStack() as first_load:
        first_load.enter_context(bounded_tasks(spark))
        with bounded_tasks(spark):
            first_load.close()
            assert [spark.conf.get(key) for key in PARTITION_SIZE_CONFIGS] == [
                str(16 * 2**20),
                "64k",
            ]
            raise InterruptedError
    assert [spark.conf.get(key) for key in PARTITION_SIZE_CONFIGS] == [large, "64k"]
