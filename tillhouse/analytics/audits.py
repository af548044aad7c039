"""Data quality audits of the feeds and the sales fact for duplicate, missing, late or unbalanced records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.amounts import decimals_to_double, safe_divide, sum_columns
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.duplicates import (
    multiset_difference,
    count_duplicates,
    summarize_duplicates,
)
from tillhouse.operators.schema import union_by_name
from tillhouse.operators.skew import allow_skew_split
from tillhouse.plans.receipts import HEADER_CALENDAR
from tillhouse.plans.sales_facts import LINE_KEY, sales_detail_fact
from tillhouse.sources.delimited import diagnose_lines
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    EXTRACT_DATE_COLUMN,
    GROWING_FEEDS,
    HEADERS,
    ITEMS,
    LINES,
    ORDER_KEY,
    ORDER_LINES,
    PAYMENT_TYPES,
    PAYMENTS,
    RECEIPT_KEY,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TICKETS,
    TILL_ACTIONS,
    Feed,
)
from tillhouse.sources.feeds import open_feeds
from tillhouse.sources.landing import EXTRACTS_FOLDER, is_export_of, read_landed_lines
from tillhouse.sources.reexports import SEPARATOR, parse_line_files

# Each feed's columns for event time (the sale) and arrival time (at head office).
_EVENT_AND_ARRIVAL_COLUMNS = {
    HEADERS: ("st_transaction_date", "st_receiveon"),
    TICKETS: ("sales_date", "receiveon"),
    ORDER_LINES: ("sales_date", "dorder_receiveon"),
    STAFF_DISCOUNTS: ("transaction_date", "copy_date"),
}
# Each entry is (master table, master key, referencing feed, foreign key).
_MASTER_FOREIGN_KEYS = (
    (BRANCHES, "branch_id", HEADERS, "st_branch_id"),
    (ITEMS, "plu", LINES, "plu"),
    (PAYMENT_TYPES, "payment_types", PAYMENTS, "payment_types"),
)


def duplicate_line_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct and duplicate raw lines of each incremental feed, across extracts."""
    feeds = open_feeds(spark, source)
    return union_by_name(
        summarize_duplicates(feeds.raw(feed).drop(EXTRACT_DATE_COLUMN)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in GROWING_FEEDS
    )


def duplicate_fact_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate receipt line keys in the sales fact, with their total and distinct row counts."""
    distinct_rows = count_duplicates(
        sales_detail_fact(open_feeds(spark, source)).drop(*HEADER_CALENDAR), "copies"
    )
    key_counts = distinct_rows.groupBy(*LINE_KEY).agg(
        *sum_columns(fact_rows="copies"), F.count("*").alias("distinct_rows")
    )
    return key_counts.filter("fact_rows > 1")


def fact_inflation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure per branch how much duplicate receipt lines in the sales fact overstate net sales."""
    fact = sales_detail_fact(open_feeds(spark, source), exact=["stdetail_net_price"])
    line_totals = fact.groupBy("branch_id", *LINE_KEY, "stdetail_net_price").agg(
        F.count("*").alias("copies"), F.sum("stdetail_net_price").alias("copies_net")
    )
    branch_totals = line_totals.groupBy("branch_id").agg(
        *sum_columns(fact_rows="copies"),
        F.count("*").alias("line_rows"),
        *sum_columns(fact_net="copies_net", line_net="stdetail_net_price"),
        F.expr("sum(copies_net - stdetail_net_price) AS overstated_net"),
    )
    return decimals_to_double(
        branch_totals.withColumn("fanout", safe_divide("fact_rows", "line_rows"))
    )


def receipt_balance_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the receipts that lack a header, lines or payments, or whose amounts do not reconcile."""
    feeds = open_feeds(spark, source)
    headers = feeds.current(
        HEADERS, RECEIPT_KEY, exact=["st_net_price", "st_total_paid"]
    )
    lines = feeds.current(
        LINES, RECEIPT_KEY, "stdetail_flag_void", exact=["stdetail_net_price"]
    )
    payments = feeds.current(PAYMENTS, RECEIPT_KEY, exact=["paid_paid_amount"])
    amounts = union_by_name(
        [
            headers.toDF(RECEIPT_KEY, "header_net", "header_paid"),
            lines.selectExpr(
                RECEIPT_KEY,
                "if(stdetail_flag_void = 0, stdetail_net_price, 0) AS lines_net",
            ),
            payments.toDF(RECEIPT_KEY, "payments_total"),
        ]
    )
    amount_columns = amounts.columns[1:]
    issue_expr = """CASE
        WHEN header_net IS NULL THEN 'no_header'
        WHEN lines_net IS NULL THEN 'no_lines'
        WHEN payments_total IS NULL THEN 'no_payment'
        WHEN lines_net <> header_net THEN 'lines_differ'
        WHEN payments_total <> header_paid THEN 'payments_differ' END AS issue"""
    receipts = amounts.groupBy(RECEIPT_KEY).agg(*sum_columns(*amount_columns))
    return decimals_to_double(
        receipts.selectExpr(RECEIPT_KEY, issue_expr, *amount_columns).filter(
            "issue IS NOT NULL"
        )
    )


def feed_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count per day the receipts covered by each related feed, to check whether a period is complete."""
    feeds = open_feeds(spark, source)
    orders = (
        feeds.valid(ORDER_LINES, *ORDER_KEY)
        .distinct()
        .withColumn("with_order", F.lit(True))
    )
    receipts_by_flag = {
        "with_lines": feeds.valid(LINES, RECEIPT_KEY),
        "with_payment": feeds.valid(PAYMENTS, RECEIPT_KEY),
        "with_ticket": feeds.valid(TICKETS, RECEIPT_KEY, *ORDER_KEY).join(
            allow_skew_split(orders), list(ORDER_KEY), "left"
        ),
        "with_type": feeds.valid(SERVICE_TYPES, RECEIPT_KEY),
        "with_time": feeds.valid(TILL_ACTIONS, RECEIPT_KEY),
    }
    flags = [
        "with_lines",
        "with_payment",
        "with_ticket",
        "with_order",
        "with_type",
        "with_time",
    ]
    coverage = (
        union_by_name(
            df.withColumn(flag, F.lit(True)) for flag, df in receipts_by_flag.items()
        )
        .groupBy(RECEIPT_KEY)
        .agg(*[F.max(flag).alias(flag) for flag in flags])
    )
    branches = feeds.valid(BRANCHES).selectExpr(
        "branch_id AS st_branch_id", "true AS with_branch"
    )
    conditions = ["with_branch", *flags]
    return (
        feeds.current(HEADERS, RECEIPT_KEY, "st_transaction_date", "st_branch_id")
        .join(coverage, RECEIPT_KEY, "left")
        .join(branches, "st_branch_id", "left")
        .groupBy("st_transaction_date")
        .agg(
            F.count("*").alias("receipts"),
            *[F.count(flag).alias(flag) for flag in conditions],
            F.expr(f"count_if({' AND '.join(conditions)}) AS complete"),
        )
    )


def unlisted_codes(spark: SparkSession, source: str) -> DataFrame:
    """List the branch, product and payment type codes used in the feeds but missing from the master tables."""
    feeds = open_feeds(spark, source)

    def find_orphan_keys(
        master: Feed, master_key: str, feed: Feed, foreign_key: str
    ) -> DataFrame:
        references = feeds.valid(feed, foreign_key, EXTRACT_DATE_COLUMN).selectExpr(
            f"string({foreign_key}) AS code", EXTRACT_DATE_COLUMN
        )
        code_usage = references.groupBy("code").agg(
            F.count("*").alias("feed_rows"),
            F.min(EXTRACT_DATE_COLUMN).alias("first_extract"),
            F.max(EXTRACT_DATE_COLUMN).alias("last_extract"),
        )
        master_codes = feeds.valid(master).selectExpr(f"string({master_key}) AS code")
        orphan_codes = code_usage.filter(is_non_empty("code")).join(
            master_codes, "code", "left_anti"
        )
        return orphan_codes.selectExpr(
            f"'{master.name}' AS master", f"'{feed.name}' AS feed", "*"
        )

    return union_by_name(
        find_orphan_keys(*relationship) for relationship in _MASTER_FOREIGN_KEYS
    )


def split_receipt_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count per extract the receipts whose header, ticket or service type arrived only in another extract.

    A per-period load cannot join these to their lines, so this measures what it loses compared with a full load.
    """
    feeds = open_feeds(spark, source)
    line_extracts = (
        feeds.valid(LINES, RECEIPT_KEY, EXTRACT_DATE_COLUMN)
        .filter(is_non_empty(RECEIPT_KEY))
        .distinct()
    )
    related_records = union_by_name(
        feeds.valid(feed, RECEIPT_KEY, EXTRACT_DATE_COLUMN).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in (HEADERS, TICKETS, SERVICE_TYPES)
    )
    # The collected sets stay small: at most three extract dates per month of history.
    related_extracts = related_records.groupBy(RECEIPT_KEY, "feed").agg(
        F.collect_set(EXTRACT_DATE_COLUMN).alias("extracts")
    )
    is_split = ~F.array_contains("extracts", F.col(EXTRACT_DATE_COLUMN))
    return (
        line_extracts.join(related_extracts, RECEIPT_KEY)
        .groupBy(EXTRACT_DATE_COLUMN, "feed")
        .agg(
            F.count("*").alias("shared_receipts"),
            F.count_if(is_split).alias("split_receipts"),
        )
        .withColumn("split_share", safe_divide("split_receipts", "shared_receipts"))
    )


def late_arrival_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each feed's lag in days from sale to arrival, to size the lookback window for reloads."""
    feeds = open_feeds(spark, source)
    lags = union_by_name(
        feeds.valid(feed, event_column, arrival_column).selectExpr(
            f"'{feed.name}' AS feed",
            f"CAST(datediff(CAST({arrival_column} AS date), {event_column}) AS bigint) AS lag_days",
        )
        for feed, (event_column, arrival_column) in _EVENT_AND_ARRIVAL_COLUMNS.items()
    )
    feed_window = Window.partitionBy("feed")
    row_total = F.sum("row_count")
    cumulative_share = safe_divide(
        row_total.over(feed_window.orderBy("lag_days")), row_total.over(feed_window)
    )
    return count_duplicates(lags, "row_count").withColumn(
        "cumulative_share", cumulative_share
    )


def feed_file_line_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report raw feed file lines that have too few fields, fail type validation, or had undecodable bytes dropped."""
    file_filters = {
        LINES: is_export_of(LINES),
        TICKETS: is_export_of(TICKETS) & ~is_export_of(LINES),
    }
    return union_by_name(
        _diagnose_malformed_lines(
            read_landed_lines(spark, source, [EXTRACTS_FOLDER], file_filter), feed
        )
        for feed, file_filter in file_filters.items()
    )


def detail_reexport_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the lines of re-exported receipts whose row counts differ between the files and the feed."""
    file_lines = parse_line_files(spark, source).rows.select(LINES.columns)
    feed_lines = open_feeds(spark, source).valid(LINES)
    feed_lines = feed_lines.join(
        allow_skew_split(file_lines.select(RECEIPT_KEY).distinct()),
        RECEIPT_KEY,
        "left_semi",
    )
    # The file format does not distinguish nulls from empty strings.
    return multiset_difference(
        file_lines, feed_lines.fillna(""), "file_copies", "feed_copies"
    )


def _diagnose_malformed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    malformed = lines.filter(
        (F.col("dropped_bytes") > 0)
        | ~F.col("line").rlike(feed.line_pattern(SEPARATOR))
    )
    return diagnose_lines(malformed, feed, SEPARATOR).selectExpr(
        "file_id",
        "line_no",
        f"'{feed.name}' AS feed",
        "coalesce(problem, 'repaired') AS outcome",
        "bad_column",
        "dropped_bytes",
        "line AS line_text",
    )
