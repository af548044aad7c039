"""Run streaming queries with the ``availableNow`` trigger, checkpointing alongside their target tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.schema import conform_to_schema
from tillhouse.session import apply_defaults
from tillhouse.sinks.warehouse import Table, Warehouse

# These streams accept arbitrarily late rows, so keep their state on disk and use changelog checkpointing.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_stream(
    warehouse: Warehouse, table: Table, stream_df: DataFrame
) -> DataFrame:
    """Append the rows received since the last run exactly once, and return the full table."""
    writer = (
        conform_to_schema(stream_df, table.schema)
        .writeStream.format("parquet")
        .option("path", warehouse.claim(table.name))
    )
    _run_available_now(warehouse, table, writer)
    return warehouse.read(table)


def for_each_batch(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each new micro-batch and its ID. An interrupted batch is replayed on restart."""
    apply_defaults(warehouse.spark, STATE_DEFAULTS)
    _run_available_now(
        warehouse,
        table,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
    )


def _run_available_now(
    warehouse: Warehouse, table: Table, writer: DataStreamWriter
) -> None:
    checkpoint_path = warehouse.path("state", table.name, "checkpoint")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
