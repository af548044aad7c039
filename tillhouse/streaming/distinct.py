"""Deduplicate a stream, regardless of how late the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.sinks.steps import StepLog
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import EXTRACT_DATE_COLUMN, TICKETS
from tillhouse.sources.feeds import open_feeds
from tillhouse.streaming.runner import for_each_batch


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if it has appeared only in the current batch. In a stream,
    ``current_timestamp`` is the batch timestamp, which is checkpointed and reused on replay.
    """
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def pass_on_new_tickets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append new raw ticket rows, deduplicated across all batches and runs."""
    warehouse = Warehouse(spark, output)
    table = tables.DISTINCT_TICKETS
    output_log = StepLog(warehouse, table)
    tickets_df = (
        open_feeds(spark, source, streaming=True).raw(TICKETS).drop(EXTRACT_DATE_COLUMN)
    )
    for_each_batch(
        warehouse,
        table,
        deduplicate_stream(tickets_df),
        lambda batch_df, batch_id: output_log.write(batch_id, batch_df),
    )
    return output_log.read()
