"""Load the ticket files of the landing bucket. Tills re-send about one ticket in twenty."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.jobs.loading import write_with_quarantine
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.delimited import parse_lines
from tillhouse.sources.feed_layouts import TICKETS
from tillhouse.sources.reexports import SEPARATOR, read_exported_lines


def load_distinct_ticket_lines(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and parse the ticket file lines, then overwrite the ticket records table.

    Deduplication runs on the raw lines before parsing, so lines that differ in any field are all kept.
    """
    warehouse = Warehouse(spark, output)
    table = tables.TICKET_RECORDS
    lines_df = read_exported_lines(spark, source, TICKETS)
    tickets_df = parse_lines(
        lines_df.select("line").distinct(), TICKETS, SEPARATOR
    ).rows
    rejected_df = parse_lines(lines_df, TICKETS, SEPARATOR).rejected
    return write_with_quarantine(
        spark,
        lambda: warehouse.replace(table, tickets_df),
        lambda: warehouse.replace(tables.get_rejected_lines_table(table), rejected_df),
    )
