"""Forecast daily branch sales from a base level, weekday seasonality, the chain-wide trend and the latest week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.scratch import materialize
from tillhouse.sources.feed_layouts import HEADERS
from tillhouse.sources.feeds import open_feeds

# Exponential decay applied per week of age, giving a half-life of about six weeks.
WEEKLY_DECAY = 0.89
# Minimum averaging window, so that a single early sale does not dominate a new branch's forecast.
MIN_WEEKS = 4
# Shrinkage strength: the receipt count at which a weekday's mean has the same weight as the branch mean.
PATTERN_RECEIPTS = 60
# Lookback window for the chain-wide trend, and the cap on the absolute weekly growth rate.
TREND_WEEKS = 13
MAX_GROWTH = 0.05


def branch_sales_forecast(
    spark: SparkSession, source: str, *, horizon: int = 14
) -> DataFrame:
    """Forecast each branch's last ``horizon`` days from earlier data, returning predicted and actual sales."""
    headers = open_feeds(spark, source).current(
        HEADERS, "st_branch_id", "st_transaction_date", exact=["st_net_price"]
    )
    daily = (
        headers.filter(is_non_empty("st_branch_id"))
        .groupBy("st_branch_id", F.col("st_transaction_date").alias("sales_date"))
        .agg(
            F.sum("st_net_price").cast("double").alias("sales"),
            F.count("*").alias("receipts"),
        )
    )
    return forecast_holdout(materialize(daily), horizon)


def forecast_holdout(daily: DataFrame, horizon: int) -> DataFrame:
    """Forecast the last ``horizon`` days, given ``sales`` and ``receipts`` per ``st_branch_id`` and ``sales_date``.

    Blends a smoothed weekday mean with a seasonal naive forecast that repeats the latest week. The blend weight
    is fitted by least squares on the ``horizon`` days before the holdout period.
    """
    date_range = daily.agg(F.min("sales_date"), F.max("sales_date")).first()
    first_day, last_day = (day or date.today() for day in date_range)
    origin = last_day - timedelta(horizon)

    backtest = _build_forecasts(daily, first_day, origin - timedelta(horizon), horizon)
    weight_sql = "try_divide(sum((actual_sales - smoothed) * (repeated - smoothed)), sum(pow(repeated - smoothed, 2)))"
    weight = _clamp_and_round(backtest.selectExpr(weight_sql).first()[0], 0, 1)

    blend = weight * F.col("repeated") + (1 - weight) * F.col("smoothed")
    predicted = F.round(F.greatest(blend, F.lit(0.0)), 4).alias("predicted_sales")
    return _build_forecasts(daily, first_day, origin, horizon).select(
        "st_branch_id", "sales_date", "actual_sales", predicted
    )


def _build_forecasts(
    daily: DataFrame, first_day: date, origin: date, horizon: int
) -> DataFrame:
    """Build the smoothed and seasonal naive forecasts from data up to ``origin``, joined with actual sales."""
    history = daily.withColumn("age", F.datediff(F.lit(origin), "sales_date")).filter(
        "age >= 0"
    )
    history_days = (origin - first_day).days + 1
    growth_factor = 1 + _estimate_weekly_growth(history, history_days // 7)
    return (
        _build_weekly_baselines(history, history_days, growth_factor)
        .withColumn("ahead", F.expr(f"explode(sequence(1, {horizon}))"))
        .filter("pmod(-ahead, 7) = slot")
        .withColumn(
            "smoothed",
            F.col("smoothed") * F.pow(growth_factor, F.ceil(F.col("ahead") / 7)),
        )
        .withColumn("sales_date", F.date_add(F.lit(origin), "ahead"))
        .join(daily.drop("receipts"), ["st_branch_id", "sales_date"], "left")
        .withColumn("actual_sales", F.coalesce("sales", F.lit(0.0)))
    )


def _estimate_weekly_growth(history: DataFrame, complete_weeks: int) -> float:
    """Estimate growth as the regression slope of chain-wide weekly sales over their mean, damped by R-squared."""
    weekly = history.groupBy(F.expr("age div 7 AS week")).agg(
        F.sum("sales").alias("sales")
    )
    growth = f"if(count(*) < {MIN_WEEKS}, 0, try_divide(-regr_slope(sales, week), avg(sales)) * regr_r2(sales, week))"
    recent = weekly.filter(F.col("week") < min(complete_weeks, TREND_WEEKS))
    return _clamp_and_round(
        recent.selectExpr(growth).first()[0], -MAX_GROWTH, MAX_GROWTH
    )


def _build_weekly_baselines(
    history: DataFrame, history_days: int, growth_factor: float
) -> DataFrame:
    """Return the latest week's sales (``repeated``) and the ``smoothed`` mean per branch and weekday ``slot``."""
    # Sum as decimals or in a fixed order so that the forecast does not depend on partitioning.
    weekday_totals = history.groupBy("st_branch_id", F.expr("age % 7 AS slot")).agg(
        F.expr(
            f"double(sum(CAST(sales * pow({WEEKLY_DECAY}, age div 7) AS decimal(38, 10)))) AS weighted_sales"
        ),
        F.expr("sum(if(age < 7, sales, 0)) AS repeated"),
        F.expr("sum(receipts) AS receipts"),
    )
    days_open = F.expr(
        f"least(greatest(max(age) + 1, {7 * MIN_WEEKS}), {history_days}) AS days_open"
    )
    slots = (
        history.groupBy("st_branch_id")
        .agg(days_open)
        .withColumn("slot", F.expr("explode(sequence(0, 6))"))
    )

    # Days without receipts count as 0, so a weekday's total weight is a geometric series over its weeks.
    ratio = WEEKLY_DECAY / growth_factor
    weight = (1 - F.pow(ratio, F.expr("(days_open - slot + 6) div 7"))) / (1 - ratio)
    branch_window = (
        Window.partitionBy("st_branch_id").orderBy("slot").rowsBetween(-6, 6)
    )
    branch_mean = F.sum("weighted_sales").over(branch_window) / F.sum(weight).over(
        branch_window
    )
    weekday_mean = F.coalesce(F.try_divide("weighted_sales", weight), F.lit(0.0))
    blend_weight = F.col("receipts") / (F.col("receipts") + PATTERN_RECEIPTS)
    baselines = slots.join(weekday_totals, ["st_branch_id", "slot"], "left").fillna(0)
    return baselines.withColumn(
        "smoothed", blend_weight * weekday_mean + (1 - blend_weight) * branch_mean
    )


def _clamp_and_round(coefficient: float | None, lower: float, upper: float) -> float:
    """Clamp a coefficient to its bounds and round off floating-point noise caused by summation order."""
    return round(min(max(coefficient or 0.0, lower), upper), 5)
