"""Reconcile back-office reports, budgets and forecasts against POS data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.measures import aggregate_daily_store_sales, get_dated_payments
from tillhouse.functions.amounts import (
    narrow_decimal,
    decimals_to_double,
    safe_divide,
    sum_columns,
)
from tillhouse.functions.calendar import month_number
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.sources.feeds import open_feeds
from tillhouse.sources.reports import (
    BUDGET,
    FORECAST,
    REVISION_ORDER,
    STORE_KPIS,
    TENDERS,
)

# Maximum difference, relative to the POS amount, at which a reported amount still matches.
TOLERANCE = Decimal("0.01")


def kpi_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile reported net sales and check counts against POS receipts, per store and day."""
    join_keys = ["store_code", "date"]
    report_totals = (
        STORE_KPIS.read(spark, source)
        .rows.select(STORE_KPIS.columns)
        .distinct()
        .withColumn("net_sales", narrow_decimal("net_sales"))
        .groupBy(join_keys)
        .agg(*sum_columns(report_sales="net_sales", report_checks="checks"))
    )
    daily_sales = aggregate_daily_store_sales(open_feeds(spark, source)).filter(
        is_non_empty("store_code")
    )
    pos_totals = daily_sales.groupBy(join_keys).agg(
        *sum_columns(till_sales="net_sales", till_checks="receipts")
    )
    return _reconcile_amounts(
        report_totals.join(pos_totals, join_keys, "full"), "report_sales", "till_sales"
    )


def tender_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the daily tender report against POS payments."""
    join_keys = ["tender_type", "date"]
    records = (
        TENDERS.read(spark, source, exact=["total"])
        .rows.select(TENDERS.columns)
        .distinct()
    )
    report_totals = records.groupBy(join_keys).agg(*sum_columns(report_total="total"))
    pos_totals = (
        get_dated_payments(open_feeds(spark, source), "paid_payment_description")
        .withColumnsRenamed(
            {"paid_payment_description": "tender_type", "st_transaction_date": "date"}
        )
        .filter("date IS NOT NULL")
        .fillna({"tender_type": "UNKNOWN"})
        .groupBy(join_keys)
        .agg(*sum_columns(till_total="paid_paid_amount"))
    )
    return _reconcile_amounts(
        report_totals.join(pos_totals, join_keys, "full"), "report_total", "till_total"
    )


def budget_vs_actual(spark: SparkSession, source: str) -> DataFrame:
    """Compare each store's monthly sales with the latest revision of its budget and forecast."""
    join_keys = ["store_code", "year", "month"]
    budgets = BUDGET.read(spark, source, exact=["sales"]).rows.withColumn(
        "budget_sales", F.abs("sales")
    )
    forecasts = FORECAST.read(spark, source).rows.withColumn(
        "month", month_number("month")
    )
    forecasts = forecasts.withColumnsRenamed(
        {"site": "store_code", "sales": "forecast_sales"}
    )
    actuals = (
        aggregate_daily_store_sales(open_feeds(spark, source))
        .groupBy(
            "store_code", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(*sum_columns(actual_sales="net_sales"))
    )
    comparison = (
        max_row_per_key(budgets, join_keys, [*REVISION_ORDER, "budget_sales"])
        .join(
            max_row_per_key(forecasts, join_keys, [*REVISION_ORDER, "forecast_sales"]),
            join_keys,
            "left",
        )
        .join(actuals, join_keys, "left")
        .selectExpr(
            *join_keys,
            "budget_sales",
            "forecast_sales",
            "coalesce(actual_sales, 0) AS actual_sales"
        )
        .withColumn(
            "variance", narrow_decimal("actual_sales") - narrow_decimal("budget_sales")
        )
        .withColumn("attainment", safe_divide("actual_sales", "budget_sales"))
    )
    return decimals_to_double(comparison)


def _reconcile_amounts(df: DataFrame, report_column: str, pos_column: str) -> DataFrame:
    difference = narrow_decimal(report_column) - narrow_decimal(pos_column)
    status = (
        F.when(F.col(pos_column).isNull(), "report_only")
        .when(F.col(report_column).isNull(), "till_only")
        .when(
            F.abs(difference) <= F.abs(narrow_decimal(pos_column)) * F.lit(TOLERANCE),
            "match",
        )
        .otherwise("mismatch")
    )
    return decimals_to_double(
        df.withColumns({"difference": difference, "status": status})
    )
