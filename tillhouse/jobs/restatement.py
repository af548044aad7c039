"""Restate the sales fact to include late-arriving receipt data.

A receipt's fact rows depend only on its own feed rows, so they change only when an extract delivers more of them.
Each such extract is a *revision* (the ``turn`` column). The fact is built once per receipt and revision from the
rows delivered so far, and consecutive revisions are compared. Most receipts have a single revision, so processing
any number of extracts costs about as much as one load.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.amounts import restore_decimal
from tillhouse.jobs.loading import FeedLoad, get_extract_progress, fail_if_strict
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import allow_skew_split
from tillhouse.plans.sales_facts import (
    SALES_FEEDS,
    probe_line_join_skew,
    sales_detail_fact,
)
from tillhouse.scratch import Workspace
from tillhouse.session import bounded_tasks, run_concurrently
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import (
    EXTRACT_DATE_COLUMN,
    LINES,
    ORDER_KEY,
    ORDER_LINES,
    RECEIPT_KEY,
    TICKETS,
    Feed,
)
from tillhouse.sources.feeds import Feeds, open_feeds

_FACT = tables.RESTATED_SALES_FACT


def restate_sales_fact(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply new extracts to the sales fact, joining late rows to earlier ones, and return a summary of all changes.

    An extract with new rows is reprocessed along with all later extracts. The source must retain its history:
    earlier rows of the affected receipts are read from it, though no other rows are shuffled.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, output)
    if feeds.extracts is not None:
        raise ValueError(
            "a restatement needs all extracts; it finds the new ones by itself"
        )
    progress = get_extract_progress(
        warehouse, _FACT, feeds.inventory(*SALES_FEEDS), SALES_FEEDS
    )
    if pending := progress.pending(progress.contents):
        extracts = [extract for extract in progress.contents if extract >= pending[0]]
        with progress.attempt(extracts), Workspace(spark) as workspace, bounded_tasks(
            spark
        ):
            feeds = feeds.screened(workspace, *SALES_FEEDS)
            rejected_df = feeds.rejected(*SALES_FEEDS).filter(
                F.col(EXTRACT_DATE_COLUMN).isin(extracts)
                | F.col(EXTRACT_DATE_COLUMN).isNull()
            )
            load = FeedLoad(
                open_feeds(spark, source, extracts), warehouse, SALES_FEEDS, rejected_df
            )
            fail_if_strict(load.quarantine_extracts(_FACT))
            _apply_restatement(
                probe_line_join_skew(feeds), extracts, warehouse, workspace
            )
    return warehouse.read(tables.SALES_RESTATEMENTS)


def _apply_restatement(
    feeds: Feeds, extracts: Sequence[date], warehouse: Warehouse, workspace: Workspace
) -> None:
    receipts_df = workspace.store(
        _build_receipt_revisions(feeds, extracts[0], workspace)
    )
    receipt_filter = KeyFilter(receipts_df, [RECEIPT_KEY], workspace)
    tickets_df = receipt_filter.passing(
        feeds.valid(TICKETS, RECEIPT_KEY, *ORDER_KEY)
    ).join(receipts_df, RECEIPT_KEY)
    orders_df = workspace.store(tickets_df.select(*ORDER_KEY, "turn").distinct())
    revisions_by_key = {
        (RECEIPT_KEY,): (receipt_filter, receipts_df),
        ORDER_KEY: (KeyFilter(orders_df, ORDER_KEY, workspace), orders_df),
    }

    versions_df = sales_detail_fact(
        feeds.per_extract(partial(_join_to_revisions, revisions_by_key))
    )
    versions_df = workspace.store(
        versions_df.join(
            receipts_df.withColumnRenamed("turn", EXTRACT_DATE_COLUMN),
            [RECEIPT_KEY, EXTRACT_DATE_COLUMN],
        )
    )

    partitions = [
        extract
        for (extract,) in receipts_df.select("first_extract").distinct().collect()
    ]
    existing_df = warehouse.read(_FACT).filter(
        F.col("first_extract").isin(
            [extract for extract in partitions if extract < extracts[0]]
        )
    )
    unchanged_dfs = [
        receipt_filter.held_back(existing_df),
        receipt_filter.passing(existing_df).join(receipts_df, RECEIPT_KEY, "left_anti"),
    ]
    restated_df = union_by_name(
        [*unchanged_dfs, versions_df.filter("until IS NULL").select(_FACT.columns)]
    )
    run_concurrently(
        feeds.spark,
        lambda: warehouse.replace_partitions(
            _FACT, restated_df, sorted({*partitions, *extracts})
        ),
        lambda: warehouse.replace_partitions(
            tables.SALES_RESTATEMENTS,
            _compute_changes(versions_df, extracts[0]),
            extracts,
        ),
    )


def _build_receipt_revisions(
    feeds: Feeds, start_date: date, workspace: Workspace
) -> DataFrame:
    """Return one row per revision (``turn``) of each receipt that has lines and received rows from ``start_date`` on.

    Each row has the receipt's ``first_extract``, its next revision (``until``) and a single-revision flag
    (``only_turn``). Revisions before the extract of a receipt's first line are dropped. A receipt with earlier lines
    also gets a baseline revision on the day before ``start_date``, representing the data already loaded.
    """
    is_new = F.col(EXTRACT_DATE_COLUMN) >= start_date
    new_orders_df = workspace.store(
        feeds.valid(ORDER_LINES, *ORDER_KEY, EXTRACT_DATE_COLUMN)
        .filter(is_new)
        .distinct()
    )
    tickets_df = KeyFilter(new_orders_df, ORDER_KEY, workspace).passing(
        feeds.valid(TICKETS, RECEIPT_KEY, *ORDER_KEY)
    )
    update_dfs = [
        feeds.valid(feed, RECEIPT_KEY, EXTRACT_DATE_COLUMN).filter(is_new)
        for feed in SALES_FEEDS
        if RECEIPT_KEY in feed.fields
    ]
    update_dfs.append(
        tickets_df.join(new_orders_df, list(ORDER_KEY)).select(
            RECEIPT_KEY, EXTRACT_DATE_COLUMN
        )
    )
    affected_df = workspace.store(union_by_name(update_dfs).distinct())

    lines_df = KeyFilter(affected_df, [RECEIPT_KEY], workspace).passing(
        feeds.valid(LINES, RECEIPT_KEY, EXTRACT_DATE_COLUMN)
    )
    first_extracts_df = lines_df.groupBy(RECEIPT_KEY).agg(
        F.min(EXTRACT_DATE_COLUMN).alias("first_extract")
    )
    revision = F.explode(
        F.array(EXTRACT_DATE_COLUMN, F.lit(start_date - timedelta(days=1)))
    ).alias("turn")
    revisions_df = (
        affected_df.join(first_extracts_df, RECEIPT_KEY)
        .select(RECEIPT_KEY, "first_extract", revision)
        .filter("turn >= first_extract")
    )
    # Window partitions stay small: at most three revisions per month.
    receipt_window = Window.partitionBy(RECEIPT_KEY).orderBy("turn")
    prev_revision = F.lag("turn").over(receipt_window)
    next_revision = F.lead("turn").over(receipt_window)
    return revisions_df.distinct().withColumns(
        {
            "until": next_revision,
            "only_turn": prev_revision.isNull() & next_revision.isNull(),
        }
    )


def _join_to_revisions(
    by_key: Mapping[tuple, tuple[KeyFilter, DataFrame]], feed: Feed, rows: DataFrame
) -> DataFrame:
    """Repeat each row for every revision of its receipt or order on or after the row's extract date."""
    join_key = feed.join_keys[0]
    key_filter, revisions_df = by_key[join_key]
    joined_df = key_filter.passing(rows).join(
        allow_skew_split(revisions_df.select(*join_key, "turn")), list(join_key)
    )
    return joined_df.filter(f"turn >= {EXTRACT_DATE_COLUMN}").select(
        *rows.drop(EXTRACT_DATE_COLUMN).columns,
        F.col("turn").alias(EXTRACT_DATE_COLUMN),
    )


def _compute_changes(versions_df: DataFrame, start_date: date) -> DataFrame:
    """Summarize the fact rows added and removed per extract and transaction date.

    A row counts +1 at its revision and -1 at the next, so unchanged rows cancel out. Receipts with a single
    revision have nothing to cancel and skip the comparison.
    """
    columns = tables.SALES_DETAIL_FACT.columns
    deltas_expr = f"inline(array(({EXTRACT_DATE_COLUMN} AS turn, 1L AS sign), (until AS turn, -1L AS sign)))"
    deltas_df = (
        versions_df.filter("NOT only_turn")
        .selectExpr(*columns, deltas_expr)
        .filter(F.col("turn") >= start_date)
    )
    changed_df = (
        deltas_df.groupBy(*columns, F.col("turn").alias(EXTRACT_DATE_COLUMN))
        .agg(F.sum("sign").alias("gain"))
        .filter("gain <> 0")
    )
    inserted_df = versions_df.filter(
        F.col("only_turn") & (F.col(EXTRACT_DATE_COLUMN) >= start_date)
    ).selectExpr(*columns, EXTRACT_DATE_COLUMN, "1L AS gain")
    return (
        changed_df.unionByName(inserted_df)
        .groupBy(EXTRACT_DATE_COLUMN, "st_transaction_date")
        .agg(
            F.expr("sum(greatest(gain, 0)) AS rows_added"),
            F.expr("sum(greatest(-gain, 0)) AS rows_removed"),
            F.count_distinct(RECEIPT_KEY).alias("receipts"),
            F.sum(F.col("gain").cast("int") * restore_decimal("stdetail_net_price"))
            .cast("double")
            .alias("net_change"),
        )
    )
