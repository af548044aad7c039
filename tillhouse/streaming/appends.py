"""Streaming loads that parse incoming rows into typed columns and append them to a table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.plans.receipts import label_payments
from tillhouse.scratch import Workspace
from tillhouse.session import run_concurrently
from tillhouse.sinks.steps import StepLog
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.delimited import parse_lines
from tillhouse.sources.feed_layouts import LINES, PAYMENTS
from tillhouse.sources.feeds import open_feeds
from tillhouse.sources.landing import (
    EXTRACTS_FOLDER,
    read_batch_lines,
    is_export_of,
    stream_landing_folder,
)
from tillhouse.sources.reexports import SEPARATOR
from tillhouse.streaming.runner import append_stream, for_each_batch


def load_new_line_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append rows from newly landed receipt line files, loading each file exactly once."""
    warehouse = Warehouse(spark, output)
    table = tables.LANDED_LINES
    output_log = StepLog(warehouse, table)
    quarantine_log = StepLog(warehouse, tables.get_rejected_lines_table(table))

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark) as workspace:
            lines_df = workspace.store(
                read_batch_lines(files_df, source).drop("dropped_bytes")
            )
            valid_df, rejected_df = parse_lines(lines_df, LINES, SEPARATOR)
            run_concurrently(
                spark,
                lambda: output_log.write(batch_id, valid_df.drop("path")),
                lambda: quarantine_log.write(batch_id, rejected_df),
            )

    new_files_df = stream_landing_folder(spark, source, EXTRACTS_FOLDER).filter(
        is_export_of(LINES)
    )
    for_each_batch(warehouse, table, new_files_df, process_batch)
    return output_log.read()


def label_new_payments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new payments, enriched with labels from the current payment type master."""
    warehouse = Warehouse(spark, output)
    table = tables.LABELLED_PAYMENTS
    feeds = open_feeds(spark, source, streaming=True)
    payments_df, _ = run_concurrently(
        spark,
        lambda: append_stream(
            warehouse, table, label_payments(feeds.valid(PAYMENTS), feeds)
        ),
        lambda: append_stream(
            warehouse, tables.get_rejected_rows_table(table), feeds.rejected(PAYMENTS)
        ),
    )
    return payments_df
