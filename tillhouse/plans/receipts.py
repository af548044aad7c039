"""Read and join receipt-level feeds: headers, service types, payments and staff discounts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import calendar_column_names, with_calendar_columns
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import MATCHED, drop_blank_matches, merge_join
from tillhouse.operators.skew import allow_skew_split
from tillhouse.sources.feed_layouts import (
    BRANCHES,
    HEADERS,
    PAYMENT_TYPES,
    PAYMENTS,
    RECEIPT_KEY,
    SERVICE_TYPES,
    STAFF_DISCOUNTS,
    TILL_ACTIONS,
)
from tillhouse.sources.feeds import Feeds, open_feeds

HEADER_CALENDAR = calendar_column_names("st_")
SERVICE_TYPE_COLUMNS = (RECEIPT_KEY, "dtype", "sales_date")
TILL_ACTION_COLUMNS = (RECEIPT_KEY, "timetrans", "datetime_trans", "type_trans")
TENDER_COLUMNS = ("paid_payment_description", "paid_types", "card_code")
DISCOUNT_KEY = (RECEIPT_KEY, "plu", "branch_id")
DISCOUNT_COLUMNS = (
    *DISCOUNT_KEY,
    "disc_time",
    "flag_void",
    "copy_date",
    "copy_date_time",
    "transaction_date",
)


def with_header_calendar(df: DataFrame) -> DataFrame:
    """Add the calendar columns ``st_year`` through ``st_week``, derived from the header's transaction date."""
    return with_calendar_columns(df, "st_transaction_date", HEADER_CALENDAR)


def read_headers_with_branch(feeds: Feeds, *columns: str) -> DataFrame:
    """Read each valid header's receipt number, ``columns`` and ``branch_id`` (null for unknown branches)."""
    headers = feeds.valid(HEADERS, RECEIPT_KEY, "st_branch_id", *columns)
    branches = feeds.valid(BRANCHES, "branch_id")
    return merge_join(headers, branches, "st_branch_id", right_on="branch_id").drop(
        "st_branch_id"
    )


def read_service_types_with_receipt(feeds: Feeds, *columns: str) -> DataFrame:
    """Read service type records with a non-empty receipt number."""
    return feeds.valid(SERVICE_TYPES, *SERVICE_TYPE_COLUMNS, *columns).filter(
        is_non_empty(RECEIPT_KEY)
    )


def with_till_actions(
    feeds: Feeds, service_types: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Left join service types to till actions by receipt, dropping matches with a blank action type.

    If ``distinct`` is set, both sides are deduplicated before the join so that duplicates do not fan out.
    """
    actions = feeds.valid(TILL_ACTIONS, *TILL_ACTION_COLUMNS)
    if distinct:
        service_types = service_types.distinct()
        actions = actions.distinct()
    joined = merge_join(
        service_types,
        actions,
        feeds.key(RECEIPT_KEY),
        matched=MATCHED,
        skewed=feeds.skewed(TILL_ACTIONS),
    )
    return drop_blank_matches(joined, "type_trans").drop(MATCHED)


def join_service(
    feeds: Feeds, df: DataFrame, service: DataFrame, *, typed_only: bool = False
) -> DataFrame:
    """Left join ``df`` to the output of ``with_till_actions``. ``typed_only`` drops matches with a blank type."""
    skewed = feeds.skewed(SERVICE_TYPES, TILL_ACTIONS)
    joined = merge_join(
        df,
        allow_skew_split(service),
        feeds.key(RECEIPT_KEY),
        matched=MATCHED,
        skewed=skewed,
    )
    return (drop_blank_matches(joined, "dtype") if typed_only else joined).drop(MATCHED)


def join_discounts(feeds: Feeds, df: DataFrame, discounts: DataFrame) -> DataFrame:
    """Left join ``df`` to staff discounts by receipt, product and branch, flagging matches in ``part_disc``."""
    skewed = feeds.skewed(STAFF_DISCOUNTS)
    return merge_join(
        df, discounts, feeds.key(*DISCOUNT_KEY), matched="part_disc", skewed=skewed
    )


def label_payments(payments: DataFrame, feeds: Feeds) -> DataFrame:
    """Add tender details and a ``known_type`` match flag to payments, dropping matches with a blank tender type."""
    tenders = feeds.valid(PAYMENT_TYPES, "payment_types", *TENDER_COLUMNS)
    joined = merge_join(payments, tenders, "payment_types", matched="known_type")
    return drop_blank_matches(joined, "paid_types", "known_type")


def labelled_payments(feeds: Feeds) -> DataFrame:
    """Read valid payment amounts, labelled with their tender details."""
    return label_payments(
        feeds.valid(PAYMENTS, RECEIPT_KEY, "payment_types", "paid_paid_amount"), feeds
    )


def build_transaction_fact(feeds: Feeds) -> DataFrame:
    """Return all valid headers with calendar columns added."""
    return with_header_calendar(feeds.valid(HEADERS))


def build_service_type_fact(feeds: Feeds) -> DataFrame:
    """Return the distinct combinations of service type, till action and branch for each receipt."""
    feeds.probe(TILL_ACTIONS, HEADERS)
    service = with_till_actions(
        feeds, read_service_types_with_receipt(feeds), distinct=True
    ).drop("datetime_trans")
    headers = read_headers_with_branch(feeds).distinct()
    return merge_join(
        service, headers, feeds.key(RECEIPT_KEY), skewed=feeds.skewed(HEADERS)
    ).distinct()


def transaction_branch_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Enrich valid headers with calendar columns and branch attributes."""
    feeds = open_feeds(spark, source)
    headers = with_header_calendar(
        feeds.valid(HEADERS, RECEIPT_KEY, "st_transaction_date", "st_branch_id")
    )
    joined = merge_join(
        headers, feeds.valid(BRANCHES), "st_branch_id", right_on="branch_id"
    )
    return joined.select(
        RECEIPT_KEY,
        "st_transaction_date",
        *HEADER_CALENDAR,
        "st_branch_id",
        *BRANCHES.columns
    )


def received_service_types(spark: SparkSession, source: str) -> DataFrame:
    """Return distinct service type records that have a receipt number and were received by head office.

    The tills write the literal string "NULL" to ``receiveon`` for records that were never received.
    """
    service_types = read_service_types_with_receipt(
        open_feeds(spark, source), "receiveon"
    )
    return (
        service_types.filter("receiveon IS DISTINCT FROM 'NULL'")
        .drop("receiveon")
        .distinct()
    )
