"""Assign global row indexes without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.scratch import materialize


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a zero-based row index named ``index_column``, ordered by ``order_by``.

    Rows are numbered within range partitions and materialized, then offset by the total row count of the
    preceding partitions. The unpartitioned window processes only one row per range partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = numbered.groupBy("_part").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_row_count = F.sum("size").over(Window.orderBy("_part")) - F.col("size")
    offsets = partition_stats.select(
        "_part", (preceding_row_count - F.col("first")).alias("_shift")
    )
    return numbered.join(offsets, "_part").select(
        *df.columns, F.expr("_serial + _shift").alias(index_column)
    )
