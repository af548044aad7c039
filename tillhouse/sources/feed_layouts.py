"""Layouts of the point-of-sale (POS) and master data feeds, with field names and types in file order."""

from collections.abc import Iterable
from dataclasses import dataclass

from tillhouse.functions.fields import (
    TIME,
    DATE,
    INTEGER,
    NUMBER,
    UNUSED,
    TIMESTAMP,
    TIMESTAMP_DATE,
    TIMESTAMP_TIME,
    TEXT,
    TRIMMED,
    FieldType,
    timestamp_sql,
)
from tillhouse.sources.layout import Layout

RECEIPT_KEY = "transaction_number"
# The most selective column comes first: a sort-merge join sorts fastest when its leading key has high cardinality.
ORDER_KEY = ("order_id", "branch_id", "sales_date", "cash_register_id")
# For incremental feeds, the start date of the ten-day extract that delivered the row.
EXTRACT_DATE_COLUMN = "extract_date"


@dataclass(frozen=True, eq=False)
class Feed(Layout):
    """A POS feed definition.

    A ``growing`` feed arrives in incremental extracts; master data arrives as a full snapshot. ``join_keys``
    are the keys used to join to other incremental feeds. When POS terminals resend corrected rows,
    ``version_key`` is the deduplication key and ``latest_by`` determines the latest version.
    ``optional_receipt`` marks feeds in which the receipt number may be missing, e.g. for an unpaid ticket.
    """

    growing: bool = True
    join_keys: tuple[tuple[str, ...], ...] = ((RECEIPT_KEY,),)
    version_key: tuple[str, ...] = ()
    latest_by: str = EXTRACT_DATE_COLUMN
    optional_receipt: bool = False

    @property
    def raw_schema(self) -> str:
        fields = [f"`{name}` string" for name in self.fields]
        return ", ".join(
            [*fields, f"{EXTRACT_DATE_COLUMN} date"] if self.growing else fields
        )


HEADERS = Feed(
    "sales_transactions",
    {
        "transaction_number": TEXT,
        "st_cashier_id": INTEGER,
        "st_customer_id": TRIMMED,
        "card_number": UNUSED,
        "st_spending_program_id": TRIMMED,
        "st_transaction_date": TIMESTAMP_DATE,
        "st_total_discount": NUMBER,
        "points_of_spending_program": UNUSED,
        "point_of_item_program": UNUSED,
        "point_of_card_program": UNUSED,
        "payment_program_id": UNUSED,
        "st_branch_id": TEXT,
        "st_cash_register_id": INTEGER,
        "st_total_paid": NUMBER,
        "st_net_price": NUMBER,
        "st_tax": NUMBER,
        "net_amount": UNUSED,
        "change_amount": UNUSED,
        "flag_arrange": UNUSED,
        "workmanship": UNUSED,
        "st_flag_return": INTEGER,
        "st_register_return": INTEGER,
        "st_trans_date_return": TIMESTAMP_DATE,
        "st_trans_num_return": TRIMMED,
        "last_point": UNUSED,
        "get_point": UNUSED,
        "status": UNUSED,
        "upload_status": UNUSED,
        "st_trans_time": TRIMMED,
        "st_store_type": TRIMMED,
        "st_receiveon": TIMESTAMP_DATE,
        "st_micros_transaction_number": UNUSED,
    },
    derived={
        "sold_at": TIMESTAMP.convert("st_transaction_date"),
        "received_at": TIMESTAMP.convert("st_receiveon"),
        "loyalty_card": TRIMMED.convert("card_number"),
    },
    version_key=(RECEIPT_KEY,),
    latest_by="received_at",
)

LINES = Feed(
    "sales_transaction_details",
    {
        "transaction_number": TEXT,
        "stdetail_seq": INTEGER,
        "plu": TRIMMED,
        "stdetail_item_description": TEXT,
        "stdetail_price": NUMBER,
        "stdetail_qty": NUMBER,
        "stdetail_amount": NUMBER,
        "stdetail_discount_percentage": NUMBER,
        "stdetail_discount_amount": NUMBER,
        "stdetail_extradisc_pct": NUMBER,
        "stdetail_extradisc_amt": NUMBER,
        "stdetail_net_price": NUMBER,
        "stdetail_point_received": INTEGER,
        "stdetail_flag_void": INTEGER,
        "stdetail_flag_status": INTEGER,
        "stdetail_flag_paket_discount": INTEGER,
        "stdetail_upsizeto": TEXT,
        "micros_transaction_number": TEXT,
    },
    version_key=(RECEIPT_KEY, "stdetail_seq"),
)

PAYMENTS = Feed(
    "paid",
    {
        "transaction_number": TEXT,
        "payment_types": INTEGER,
        "seq": INTEGER,
        "currency_id": UNUSED,
        "currency_rate": UNUSED,
        "credit_card_no": UNUSED,
        "credit_card_name": UNUSED,
        "paid_paid_amount": NUMBER,
        "shift": UNUSED,
        "micros_transaction_number": UNUSED,
    },
    version_key=(RECEIPT_KEY, "seq"),
)

TICKETS = Feed(
    "daily_table",
    {
        "sales_date": TIMESTAMP_DATE,
        "cash_register_id": TEXT,
        "order_id": INTEGER,
        "numtable": UNUSED,
        "status": UNUSED,
        "dtype": UNUSED,
        "transaction_number": TEXT,
        "bill_seq": UNUSED,
        "cover": UNUSED,
        "branch_id": TEXT,
        "receiveon": TIMESTAMP_DATE,
        "micros_transaction_number": TEXT,
    },
    join_keys=((RECEIPT_KEY,), ORDER_KEY),
    optional_receipt=True,
)

ORDER_LINES = Feed(
    "daily_order",
    {
        "sales_date": TIMESTAMP_DATE,
        "cash_register_id": TEXT,
        "order_id": INTEGER,
        "order_idx": INTEGER,
        "mn_id": UNUSED,
        "mn_idx": UNUSED,
        "sz_id": UNUSED,
        "k_id": UNUSED,
        "plu": TRIMMED,
        "qty": NUMBER,
        "flag_void": UNUSED,
        "status": UNUSED,
        "printed": UNUSED,
        "dorder_ordertxt": TEXT,
        "userid": UNUSED,
        "pdisc": INTEGER,
        "pdisc_no": UNUSED,
        "upsize": UNUSED,
        "upsizeto": UNUSED,
        "price": NUMBER,
        "fp": UNUSED,
        "dorder_upref": TRIMMED,
        "branch_id": TEXT,
        "dorder_receiveon": TIMESTAMP_DATE,
    },
    join_keys=(ORDER_KEY,),
)

SERVICE_TYPES = Feed(
    "transaction_types",
    {
        "transaction_number": TRIMMED,
        "dtype": TRIMMED,
        "receiveon": TRIMMED,
        "sales_date": DATE,
    },
    optional_receipt=True,
)

TILL_ACTIONS = Feed(
    "transaction_times",
    {
        "trans_date": DATE,
        "timetrans": TIME,
        "transaction_number": TRIMMED,
        "type_trans": TRIMMED,
    },
    derived={"datetime_trans": timestamp_sql("trans_date", "timetrans")},
    optional_receipt=True,
)

STAFF_DISCOUNTS = Feed(
    "staff_discounts",
    {
        "card_no": TRIMMED,
        "transaction_number": TRIMMED,
        "disc_time": TIMESTAMP_DATE,
        "plu": TRIMMED,
        "flag_void": INTEGER,
        "copy_date": TIMESTAMP,
        "branch_id": TRIMMED,
        "transaction_date": TIMESTAMP_DATE,
    },
    derived={"copy_date_time": TIMESTAMP_TIME.convert("copy_date")},
)

BRANCHES = Feed(
    "branches",
    {
        "branch_id": TEXT,
        "branch_sap": TRIMMED,
        "branch_name": TRIMMED,
        "branch_profile": INTEGER,
    },
    growing=False,
)

PAYMENT_TYPES = Feed(
    "payment_type_master",
    {
        "payment_types": INTEGER,
        "paid_payment_description": TRIMMED,
        "paid_types": TRIMMED,
        "seq": INTEGER,
        "card_code": TRIMMED,
    },
    growing=False,
)

# The item feed with every field typed.
PRICE_LIST = Feed(
    "item_master",
    {
        "branch_id": TEXT,
        "plu": TRIMMED,
        "item_class": TEXT,
        "item_burui": TEXT,
        "dp2": TEXT,
        "supplier_code": TEXT,
        "splu": TEXT,
        "item_description": TRIMMED,
        "normal_price": NUMBER,
        "current_price": FieldType(TRIMMED.convert, NUMBER.pattern),
        "disc_percent": NUMBER,
        "minqty4disc": NUMBER,
        "point": NUMBER,
        "constraint_qty": NUMBER,
        "constraint_amt": NUMBER,
        "constraint_point": NUMBER,
        "constraint_flag": NUMBER,
        "point_item_flag": NUMBER,
        "point_spending_flag": NUMBER,
        "get_class_flag": NUMBER,
        "flag": INTEGER,
        "margin": NUMBER,
        "last_update": TIMESTAMP,
        "unit_of_measure": TEXT,
        "item_article_code": TRIMMED,
        "item_long_description": TEXT,
        "brand": TEXT,
        "package": NUMBER,
        "perishable": INTEGER,
        "store_type": INTEGER,
    },
    growing=False,
)

# The same feed as a product dimension, where an invalid price must not cause the product to be rejected.
_ITEM_COLUMNS = ("plu", "item_burui", "item_article_code", "item_long_description")
ITEMS = Feed(
    PRICE_LIST.name,
    {
        name: field_type if name in _ITEM_COLUMNS else UNUSED
        for name, field_type in PRICE_LIST.fields.items()
    },
    growing=False,
)

GROWING_FEEDS = (
    HEADERS,
    LINES,
    PAYMENTS,
    TICKETS,
    ORDER_LINES,
    SERVICE_TYPES,
    TILL_ACTIONS,
    STAFF_DISCOUNTS,
)
ALL_FEEDS = (*GROWING_FEEDS, BRANCHES, PAYMENT_TYPES, PRICE_LIST)


def parse_feed_assignments(assignments: Iterable[str]) -> dict[Feed, str]:
    """Parse ``<feed name>=<value>`` strings into a mapping from feed to value."""
    feeds_by_name = {feed.name: feed for feed in ALL_FEEDS}
    values = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in feeds_by_name or not value:
            raise ValueError(
                f"{assignment!r} is not FEED=VALUE with one of the feeds {', '.join(feeds_by_name)}"
            )
        values[feeds_by_name[name]] = value
    return values
