"""Sales reports. Amounts are summed as exact decimals; window functions run only on aggregated rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.measures import (
    HEADER_AMOUNTS,
    aggregate_daily_store_sales,
    get_dated_payments,
    truncate_to_month,
    get_sold_lines,
)
from tillhouse.functions.amounts import decimals_to_double, safe_divide, sum_columns
from tillhouse.functions.calendar import day_name
from tillhouse.functions.text import filled, is_non_empty
from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.operators.skew import allow_skew_split
from tillhouse.plans.receipts import with_header_calendar
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    ITEMS,
    RECEIPT_KEY,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TILL_ACTIONS,
)
from tillhouse.sources.feeds import open_feeds
from tillhouse.sources.reports import REVISION_ORDER, STORES


def daily_branch_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate receipts by branch and day."""
    feeds = open_feeds(spark, source)
    group_keys = ["st_branch_id", "st_transaction_date"]
    amount_columns = {**HEADER_AMOUNTS, "total_paid": "st_total_paid"}
    headers = feeds.current(
        HEADERS, *group_keys, "st_flag_return", exact=list(amount_columns.values())
    )
    daily_sales = headers.groupBy(group_keys).agg(
        F.count("*").alias("receipts"),
        F.expr("count_if(st_flag_return = 1) AS return_receipts"),
        *sum_columns(**amount_columns),
    )
    branch_names = feeds.valid(BRANCHES, "branch_id", "branch_name").withColumnRenamed(
        "branch_id", "st_branch_id"
    )
    average_receipt = safe_divide("net_sales", "receipts").alias("average_receipt")
    enriched_sales = daily_sales.join(branch_names, "st_branch_id", "left")
    return decimals_to_double(
        enriched_sales.select(
            *group_keys,
            "branch_name",
            "receipts",
            "return_receipts",
            *amount_columns,
            average_receipt,
        )
    )


def sales_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate receipts overall and by year, month, week and weekday, with exact distinct customer counts."""
    headers = open_feeds(spark, source).current(
        HEADERS,
        "st_transaction_date",
        "st_customer_id",
        exact=list(HEADER_AMOUNTS.values()),
    )
    # Grouping sets replicate their input once per level, so pre-aggregate to one row per day and customer.
    daily_customer_sales = headers.groupBy(
        "st_transaction_date", filled("st_customer_id").alias("customer")
    ).agg(F.count("*").alias("receipts"), *sum_columns(**HEADER_AMOUNTS))
    calendar_columns = ["st_year", "st_month", "st_week", "st_dayname"]
    grouping_sets = [
        [],
        ["st_year"],
        ["st_year", "st_month"],
        ["st_year", "st_week"],
        ["st_dayname"],
    ]
    totals = (
        with_header_calendar(daily_customer_sales)
        .groupingSets(grouping_sets, *calendar_columns)
        .agg(
            *sum_columns("receipts"),
            F.count_distinct("customer").alias("customers"),
            *sum_columns(*HEADER_AMOUNTS),
        )
    )
    level_sql = (
        "CASE WHEN st_dayname IS NOT NULL THEN 'weekday' WHEN st_week IS NOT NULL THEN 'week'"
        " WHEN st_month IS NOT NULL THEN 'month' WHEN st_year IS NOT NULL THEN 'year' ELSE 'total' END"
    )
    return decimals_to_double(totals.selectExpr(f"{level_sql} AS level", "*"))


def item_sales_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's monthly quantity, sales and share of monthly net sales, with its product group."""
    feeds = open_feeds(spark, source)
    amount_suffixes = ["qty", "amount", "discount_amount", "extradisc_amt", "net_price"]
    lines = get_sold_lines(
        feeds, exact=[f"stdetail_{suffix}" for suffix in amount_suffixes]
    )
    monthly_sales = (
        lines.withColumn(
            "discounts", F.expr("stdetail_discount_amount + stdetail_extradisc_amt")
        )
        .join(
            allow_skew_split(
                feeds.current(HEADERS, RECEIPT_KEY, "st_transaction_date")
            ),
            RECEIPT_KEY,
        )
        .groupBy(truncate_to_month("st_transaction_date"), "plu")
        .agg(
            *sum_columns(
                quantity="stdetail_qty",
                gross_sales="stdetail_amount",
                discounts="discounts",
                net_sales="stdetail_net_price",
            )
        )
    )
    product_groups = (
        feeds.valid(ITEMS)
        .groupBy("plu")
        .agg(F.min(filled("item_burui")).alias("item_burui"))
    )
    sales_share = safe_divide(
        "net_sales", F.sum("net_sales").over(Window.partitionBy("month"))
    ).alias("sales_share")
    return decimals_to_double(
        monthly_sales.join(product_groups, "plu", "left").select(
            "month",
            "plu",
            "item_burui",
            "quantity",
            "gross_sales",
            "discounts",
            "net_sales",
            sales_share,
        )
    )


def top_items_per_branch(
    spark: SparkSession, source: str, *, top: int = 5
) -> DataFrame:
    """Return the top products by net sales in each branch, breaking ties by ascending product code."""
    feeds = open_feeds(spark, source)
    receipt_branches = feeds.current(HEADERS, RECEIPT_KEY, "st_branch_id").filter(
        is_non_empty("st_branch_id")
    )
    product_sales = (
        get_sold_lines(feeds, exact=["stdetail_net_price", "stdetail_qty"])
        .join(allow_skew_split(receipt_branches), RECEIPT_KEY)
        .groupBy("st_branch_id", "plu")
        .agg(
            *sum_columns(net_sales="stdetail_net_price", quantity="stdetail_qty"),
            F.count_distinct(RECEIPT_KEY).alias("receipts"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("st_branch_id").orderBy(F.desc("net_sales"), "plu")
    )
    top_products = product_sales.withColumn("item_rank", rank).filter(
        F.col("item_rank") <= top
    )
    return decimals_to_double(
        top_products.select(
            "st_branch_id",
            F.col("item_rank").cast("bigint"),
            "plu",
            "net_sales",
            "quantity",
            "receipts",
        )
    )


def tender_mix_daily(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments by day and tender type, with each type's share of the daily total."""
    payments = get_dated_payments(open_feeds(spark, source), "paid_types")
    daily_payments = payments.groupBy("st_transaction_date", "paid_types").agg(
        F.count("*").alias("payments"),
        F.count_distinct(RECEIPT_KEY).alias("receipts"),
        *sum_columns(total="paid_paid_amount"),
    )
    day_total = F.sum("total").over(Window.partitionBy("st_transaction_date"))
    return decimals_to_double(
        daily_payments.withColumns(
            {
                "average": safe_divide("total", "payments"),
                "share": safe_divide("total", day_total),
            }
        )
    )


def service_hourly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate receipts and sales by service type, weekday and hour of the first till action, for staffing."""
    feeds = open_feeds(spark, source)
    service_types = (
        feeds.valid(SERVICE_TYPES)
        .groupBy(RECEIPT_KEY)
        .agg(F.min(filled("dtype")).alias("dtype"))
    )
    actions = feeds.valid(
        TILL_ACTIONS, RECEIPT_KEY, "datetime_trans", "type_trans"
    ).filter(is_non_empty("type_trans"))
    first_action_hours = actions.groupBy(RECEIPT_KEY).agg(
        F.hour(F.min("datetime_trans")).cast("bigint").alias("hour")
    )
    return decimals_to_double(
        feeds.current(
            HEADERS, RECEIPT_KEY, "st_transaction_date", exact=["st_net_price"]
        )
        .join(service_types, RECEIPT_KEY, "left")
        .join(first_action_hours, RECEIPT_KEY, "left")
        .groupBy("dtype", day_name("st_transaction_date").alias("st_dayname"), "hour")
        .agg(F.count("*").alias("receipts"), *sum_columns(net_sales="st_net_price"))
    )


def staff_discount_usage(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each staff card's monthly usage and discount cost to help detect misuse."""
    feeds = open_feeds(spark, source)
    group_keys = ["card_no", "month"]
    staff_discounts = (
        feeds.valid(STAFF_DISCOUNTS)
        .filter(
            (F.col("flag_void") == 0)
            & is_non_empty("card_no")
            & is_non_empty(RECEIPT_KEY)
            & is_non_empty("plu")
        )
        .withColumn("month", truncate_to_month("transaction_date"))
    )
    card_activity = staff_discounts.groupBy(group_keys).agg(
        F.count_distinct(RECEIPT_KEY).alias("receipts"),
        F.count_distinct(filled("branch_id")).alias("branches"),
        F.count_distinct("transaction_date").alias("days"),
    )
    discount_totals = (
        get_sold_lines(feeds, exact=["stdetail_discount_amount"])
        .join(
            staff_discounts.select(*group_keys, RECEIPT_KEY, "plu").distinct(),
            [RECEIPT_KEY, "plu"],
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("matched_lines"),
            *sum_columns(discount_amount="stdetail_discount_amount"),
        )
    )
    usage = decimals_to_double(card_activity.join(discount_totals, group_keys, "left"))
    return usage.fillna(0, ["matched_lines", "discount_amount"])


def district_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank districts within each region by monthly net sales, using each store's latest district assignment."""
    district_keys = ["region_no", "district_no"]
    latest_stores = max_row_per_key(
        STORES.read(spark, source).rows,
        ["site_code"],
        [*REVISION_ORDER, *district_keys],
    )
    monthly_sales = (
        aggregate_daily_store_sales(open_feeds(spark, source))
        .join(latest_stores, F.col("store_code") == F.col("site_code"), "left")
        .groupBy(truncate_to_month("date"), *district_keys)
        .agg(*sum_columns("receipts", "net_sales"))
    )
    rank = F.rank().over(
        Window.partitionBy("month", "region_no").orderBy(F.desc("net_sales"))
    )
    return decimals_to_double(
        monthly_sales.withColumn("district_rank", rank.cast("bigint"))
    )
