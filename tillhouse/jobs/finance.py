"""Finance report loads. Each fully refreshes its table from all files in the report's folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.jobs.loading import write_with_quarantine
from tillhouse.operators.schema import union_by_name
from tillhouse.scratch import Workspace
from tillhouse.session import run_concurrently
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources import reports
from tillhouse.sources.landing import read_landing_folders
from tillhouse.sources.layout import ParseResult
from tillhouse.sources.reports import Report

REPORT_TABLES = {
    reports.DISCOUNTS: tables.DAILY_DISCOUNTS,
    reports.TENDERS: tables.DAILY_TENDERS,
    reports.STORE_KPIS: tables.STORE_KPIS,
    reports.ORDER_TYPES: tables.ORDER_TYPE_SALES,
    reports.TAKEAWAY_FEES: tables.TAKEAWAY_FEES,
    reports.SALES_MIX: tables.SALES_MIX,
    reports.BUDGET: tables.BUDGET,
    reports.FORECAST: tables.FORECAST,
    reports.STORES: tables.STORE_LIST,
}
_LINEAGE_COLUMNS = ("file_id", "path", "landed_at", "line_no")
_COUNT_COLUMNS = ("files", "loaded_rows", "rejected_rows")


def load_daily_discounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of daily totals by discount type."""
    return _load_report(spark, source, output, reports.DISCOUNTS)


def load_daily_tenders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of daily totals by tender."""
    return _load_report(spark, source, output, reports.TENDERS)


def load_store_kpis(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of KPIs by store and date."""
    return _load_report(spark, source, output, reports.STORE_KPIS)


def load_order_type_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of sales by store and order type."""
    return _load_report(spark, source, output, reports.ORDER_TYPES)


def load_takeaway_fees(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of takeaway fee sales."""
    return _load_report(spark, source, output, reports.TAKEAWAY_FEES)


def load_sales_mix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of daily sales by item."""
    return _load_report(spark, source, output, reports.SALES_MIX)


def load_budget(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of monthly store budgets, including all revisions."""
    return _load_report(spark, source, output, reports.BUDGET)


def load_forecast(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of monthly store forecasts, including all revisions."""
    return _load_report(spark, source, output, reports.FORECAST)


def load_store_list(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of stores and their districts, including all revisions."""
    return _load_report(spark, source, output, reports.STORES)


def export_distinct_discounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the discounts report, deduplicating records across all uploads."""
    warehouse = Warehouse(spark, output)
    table = tables.DISTINCT_DISCOUNTS
    valid_df, rejected_df = reports.DISCOUNTS.read(spark, source)
    return write_with_quarantine(
        spark,
        lambda: warehouse.export(table, valid_df.drop(*_LINEAGE_COLUMNS).distinct()),
        lambda: _write_quarantine(warehouse, table, rejected_df),
    )


def refresh_finance_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    only: Sequence[str] = (),
) -> DataFrame:
    """Overwrite all nine finance tables, or those whose folders are listed in ``only``, and return load counts.

    The loads are idempotent, so an interrupted job can simply be rerun.
    """
    if unknown_names := set(only) - {report.name for report in REPORT_TABLES}:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown_names))}")
    selected_reports = [
        report for report in REPORT_TABLES if report.name in only or not only
    ]
    warehouse = Warehouse(spark, output)
    with Workspace(spark) as workspace:
        parsed = reports.read_reports(spark, source, selected_reports, workspace)
        run_concurrently(
            spark,
            *[
                partial(_replace_table, warehouse, *args)
                for args in zip(selected_reports, parsed)
            ],
        )
    return _load_counts(warehouse, source, selected_reports)


def _load_report(
    spark: SparkSession, source: str, output: str | None, report: Report
) -> DataFrame:
    return _replace_table(Warehouse(spark, output), report, report.read(spark, source))


def _replace_table(
    warehouse: Warehouse, report: Report, parsed: ParseResult
) -> DataFrame:
    table = REPORT_TABLES[report]
    valid_df, rejected_df = parsed
    return write_with_quarantine(
        warehouse.spark,
        lambda: warehouse.replace(table, valid_df.drop(*_LINEAGE_COLUMNS)),
        lambda: _write_quarantine(warehouse, table, rejected_df),
    )


def _write_quarantine(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame
) -> DataFrame:
    return warehouse.replace(
        tables.get_rejected_lines_table(table), rejected_df.drop("landed_at")
    )


def _load_counts(
    warehouse: Warehouse, source: str, selected_reports: Sequence[Report]
) -> DataFrame:
    """Count each report's source files and the rows currently in its target and quarantine tables."""
    files = read_landing_folders(
        warehouse.spark, source, [report.folder for report in selected_reports]
    )
    indicator_dfs = [
        warehouse.spark.range(1).select(
            F.explode(F.lit([report.name for report in selected_reports])).alias(
                "report"
            )
        ),
        files.selectExpr("substring_index(path, '/', 1) AS report", "true AS files"),
    ]
    for report in selected_reports:
        table = REPORT_TABLES[report]
        for count_column, table_to_count in (
            ("loaded_rows", table),
            ("rejected_rows", tables.get_rejected_lines_table(table)),
        ):
            indicator_dfs.append(
                warehouse.read(table_to_count).selectExpr(
                    f"'{report.name}' AS report", f"true AS {count_column}"
                )
            )
    return (
        union_by_name(indicator_dfs)
        .groupBy("report")
        .agg(*[F.count(column).alias(column) for column in _COUNT_COLUMNS])
    )
