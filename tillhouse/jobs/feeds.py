"""Jobs that validate, cast or export feeds without joining them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.fields import INTEGER
from tillhouse.functions.text import empty_to_null, matches
from tillhouse.jobs.loading import FeedLoad, fail_if_strict, write_with_quarantine
from tillhouse.operators.schema import conform_to_schema, union_by_name
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    EXTRACT_DATE_COLUMN,
    GROWING_FEEDS,
    HEADERS,
    LINES,
    ORDER_LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    STAFF_DISCOUNTS,
)
from tillhouse.sources.feeds import Feeds, open_feeds
from tillhouse.sources.record_dumps import parse_record_dump


def quarantine_feeds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate every feed and quarantine invalid rows. In strict mode, fail after writing if any are found."""
    load = FeedLoad.open(
        spark, source, output, (*GROWING_FEEDS, BRANCHES, PAYMENT_TYPES)
    )
    load.refuse_to_shrink(tables.FEED_QUARANTINE.name)
    quarantine_df = load.warehouse.replace(tables.FEED_QUARANTINE, load.rejected())
    fail_if_strict(quarantine_df)
    return quarantine_df


def blank_fields_to_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw header feed with empty strings converted to null."""
    return empty_to_null(
        open_feeds(spark, source).raw(HEADERS).drop(EXTRACT_DATE_COLUMN)
    )


def load_staff_discounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the fact table of products purchased with staff cards."""
    load = FeedLoad.open(spark, source, output, (STAFF_DISCOUNTS,))
    return load.replace(tables.STAFF_DISCOUNT_FACT, _staff_discounts)


def export_order_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the typed order lines as JSON Lines and return a DataFrame read from the export."""
    load = FeedLoad.open(spark, source, output, (ORDER_LINES,))
    return load.export(tables.ORDER_RECORDS, lambda feeds: feeds.valid(ORDER_LINES))


def import_order_dump(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the order lines table from legacy text dumps containing one printed record per line."""
    warehouse = Warehouse(spark, output)
    table = tables.ORDER_RECORDS
    valid_df, rejected_df = parse_record_dump(
        spark.read.text(source).toDF("line"), table.schema
    )
    return write_with_quarantine(
        spark,
        lambda: warehouse.replace(table, valid_df),
        lambda: warehouse.replace(tables.DUMP_QUARANTINE, rejected_df),
    )


def load_receipt_data_set(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the receipt dataset with the union of headers, lines and payments in a common schema."""
    load = FeedLoad.open(spark, source, output, (HEADERS, LINES, PAYMENTS))
    return load.replace(tables.RECEIPT_DATA_SET, _receipt_data_set)


def _staff_discounts(feeds: Feeds) -> DataFrame:
    discounts = feeds.valid(STAFF_DISCOUNTS, *STAFF_DISCOUNTS.columns, "copy_date_time")
    return discounts.withColumn("part_disc", F.lit(True))


def _receipt_data_set(feeds: Feeds) -> DataFrame:
    branch_id_sql = f"if({matches('st_branch_id', INTEGER.pattern)}, {INTEGER.convert('st_branch_id')}, NULL)"
    # Read as decimals so that the integer cast truncates the exact source value.
    percentage_columns = ["stdetail_discount_percentage", "stdetail_extradisc_pct"]
    dfs_by_feed = {
        HEADERS: feeds.valid(HEADERS).withColumn("st_branch_id", F.expr(branch_id_sql)),
        LINES: feeds.valid(LINES, exact=percentage_columns).withColumnRenamed(
            "plu", "stdetail_plu"
        ),
        PAYMENTS: feeds.valid(PAYMENTS).withColumnRenamed(
            "payment_types", "paid_payment_type"
        ),
    }
    return union_by_name(
        conform_to_schema(
            df.withColumn("feed", F.lit(feed.name)),
            tables.RECEIPT_DATA_SET.schema,
            allow_missing=True,
            allow_undeclared=True,
            allow_casts=True,
        )
        for feed, df in dfs_by_feed.items()
    )
