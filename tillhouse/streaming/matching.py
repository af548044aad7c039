"""Join the ticket and order line streams, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.operators.joins import merge_join
from tillhouse.operators.schema import union_by_name
from tillhouse.plans.orders import ORDER_LINE_COLUMNS, TICKET_COLUMNS, is_chargeable
from tillhouse.sinks.steps import DayLog, StepLog
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import ORDER_KEY, ORDER_LINES, TICKETS
from tillhouse.sources.feeds import open_feeds
from tillhouse.streaming.runner import for_each_batch

_TICKET_COLUMNS = (*TICKET_COLUMNS, "receiveon")


def match_new_orders(
    spark: SparkSession, source: str, output: str | None = None, *, wait_days: int = 7
) -> DataFrame:
    """Append new matches between tickets and chargeable order lines received at most ``wait_days`` apart.

    Spark's stream-stream join would have to either drop late rows or keep both feeds in the state store,
    where a skewed order key cannot be split. Instead, incoming rows are stored in a table partitioned by
    sales date, and each batch reads only the partitions for the dates it contains.
    """
    warehouse = Warehouse(spark, output)
    table = tables.MATCHED_ORDERS
    feeds = open_feeds(spark, source, streaming=True)
    output_log = StepLog(warehouse, table)
    input_log = DayLog(
        warehouse,
        f"state/{table.name}/arrivals",
        f"{table.ddl}, is_ticket boolean",
        "sales_date",
    )
    tickets_df = feeds.valid(TICKETS, *_TICKET_COLUMNS).withColumn(
        "is_ticket", F.lit(True)
    )
    order_lines_df = feeds.valid(ORDER_LINES, *ORDER_LINE_COLUMNS).withColumn(
        "is_ticket", F.lit(False)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (affected_dates := input_log.write(batch_id, batch_df)):
            return
        received_df = input_log.read(affected_dates)
        new_df = received_df.filter(F.col("step") == batch_id)
        previous_df = received_df.filter(F.col("step") < batch_id)
        matched_df = _match_tickets_to_orders(new_df, received_df).unionByName(
            _match_tickets_to_orders(previous_df, new_df)
        )
        output_log.write(
            batch_id,
            matched_df.filter(
                F.abs(F.datediff("receiveon", "dorder_receiveon")) <= wait_days
            ),
        )

    combined_df = union_by_name(
        [tickets_df, order_lines_df.filter(is_chargeable())]
    ).dropna(subset=ORDER_KEY)
    for_each_batch(warehouse, table, combined_df, process_batch)
    return output_log.read()


def _match_tickets_to_orders(
    ticket_source_df: DataFrame, order_line_source_df: DataFrame
) -> DataFrame:
    tickets_df = ticket_source_df.filter("is_ticket").select(*_TICKET_COLUMNS)
    order_lines_df = order_line_source_df.filter("NOT is_ticket").select(
        *ORDER_LINE_COLUMNS
    )
    return merge_join(tickets_df, order_lines_df, ORDER_KEY, "inner")
