"""Jobs that select landing files by name or title and deliver them unchanged."""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.functions.calendar import date_pattern
from tillhouse.functions.text import trimmed
from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.session import run_concurrently
from tillhouse.sinks.files import write_files
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.landing import file_name, read_landing, read_landing_folders

# Maps each back-office report's title cell to its data set.
DATA_SETS = {
    "Daily Discounts": "DiscDailyDetails",
    "OTComparisonV1": "IQRYOTComparison",
    "Sales Take Away Fee": "IQRYSalesTakeAwayFee",
    "Tender Media": "TendersDailyDetails",
    "Store and Date Comparison Report": "CompareKPIsByDate",
    "Sales Mix Items Summary": "SalesMixItemsSummary",
}
# This report's date cell is a "from - to" range; the end date is used in the target name.
_RANGE_DATA_SET = "CompareKPIsByDate"
_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]+)/([0-9]+)/([0-9]+)\z"

_EXTRACT_PREFIX = "data_source_yyyyMMdd_"
_EXPORT_NAME_PATTERN = rf"(?s)\A(.+)_({date_pattern('yyyyMMdd')}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9])\.txt\z"


def deliver_files_of_day(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: date = date(2020, 2, 29),
) -> DataFrame:
    """Deliver the files whose name ends in the run date and return their manifest.

    Upload names are not unique, so each file is written to ``delivered/<run date>/<file id>/<target name>``.
    """
    date_suffix_pattern = rf"_0*{run_date.year}_0*{run_date.month}_0*{run_date.day}\z"
    selected_df = (
        read_landing(spark, source)
        .withColumn("target_name", F.regexp_replace(file_name(), r"\.[^.]*\z", ""))
        .filter(F.col("target_name").rlike(date_suffix_pattern))
        .withColumn(
            "data_set", F.regexp_replace("target_name", date_suffix_pattern, "")
        )
        .withColumn("size_bytes", F.octet_length("content").cast("bigint"))
        .withColumn("name", F.concat_ws("/", "file_id", "target_name"))
    )
    warehouse = Warehouse(spark, output)
    manifest_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            tables.DELIVERED_FILES, selected_df.select(tables.DELIVERED_FILES.columns)
        ),
        lambda: write_files(
            selected_df, warehouse.path("delivered", run_date.isoformat())
        ),
    )
    return manifest_df


def route_reports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Name each inbox report from its title and date cell, and publish the latest upload for each name.

    Published files are written to ``published/<target name>``. Files with an unknown title or invalid date go to
    ``set_aside/<status>/<file id>``.
    """
    warehouse = Warehouse(spark, output)
    inbox_df = read_landing_folders(spark, source, ["inbox/"])
    routes_df = warehouse.replace(tables.REPORT_ROUTES, report_routes(inbox_df))
    target_paths_df = routes_df.filter("published OR status <> 'routed'").selectExpr(
        "file_id",
        "if(published, 'published/' || target_name, concat_ws('/', 'set_aside', status, file_id)) name",
    )
    write_files(inbox_df.join(target_paths_df, "file_id"), warehouse.location)
    return routes_df


def report_routes(inbox_df: DataFrame) -> DataFrame:
    """Return the data set, target name, routing status and ``published`` flag for each inbox file."""
    data_set = F.try_element_at(
        F.create_map(*map(F.lit, chain(*DATA_SETS.items()))), "title"
    )
    range_end = trimmed("split_part(date_text, '-', 2)")
    report_date = F.expr(f"if(data_set = '{_RANGE_DATA_SET}', {range_end}, date_text)")
    suffix = F.when(
        report_date.rlike(_MONTH_DAY_YEAR_PATTERN),
        F.regexp_replace(report_date, _MONTH_DAY_YEAR_PATTERN, "_$3_$1_$2.csv"),
    )
    named_df = inbox_df.withColumn("data_set", data_set).withColumn(
        "target_name", F.concat("data_set", suffix)
    )
    latest_df = max_row_per_key(
        named_df.dropna(subset="target_name"), ["target_name"], ["landed_at", "file_id"]
    )
    return named_df.join(
        latest_df.selectExpr("file_id", "true AS is_latest"), "file_id", "left"
    ).selectExpr(
        "file_id",
        "path",
        "data_set",
        "target_name",
        "CASE WHEN data_set IS NULL THEN 'unknown_title' WHEN target_name IS NULL THEN 'bad_date'"
        " ELSE 'routed' END AS status",
        "is_latest IS NOT NULL AS published",
    )


def delivery_name() -> Column:
    """Return the file name without its extract prefix."""
    return F.substr(file_name(), F.lit(len(_EXTRACT_PREFIX) + 1))


def feed_file_catalog(
    spark: SparkSession, source: str, *, folder: str = "data_source_20191201/"
) -> DataFrame:
    """List the files in an extract folder with their delivery name, feed and export time."""
    files_df = read_landing(spark, source).filter(F.col("path").contains(folder))
    target_name = delivery_name()
    feed, export_time = (
        F.nullif(F.regexp_extract(target_name, _EXPORT_NAME_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return files_df.select(
        "file_id",
        "path",
        target_name.alias("target_name"),
        feed.alias("feed"),
        F.to_timestamp_ntz(export_time, F.lit("yyyyMMdd_HHmmss")).alias("exported_at"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )
