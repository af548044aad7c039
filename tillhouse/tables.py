"""Definitions and schemas of all warehouse tables and exports."""

from tillhouse.sinks.warehouse import Table
from tillhouse.sources.feed_layouts import TICKETS
from tillhouse.sources.reports import STORES

_LINE_FIELDS = """
    stdetail_seq bigint, plu string, stdetail_item_description string, stdetail_price double,
    stdetail_qty double, stdetail_amount double, stdetail_discount_percentage double,
    stdetail_discount_amount double, stdetail_extradisc_pct double, stdetail_extradisc_amt double,
    stdetail_net_price double, stdetail_point_received bigint, stdetail_flag_void bigint,
    stdetail_flag_status bigint, stdetail_flag_paket_discount bigint, stdetail_upsizeto string,
    micros_transaction_number string"""
_RECEIPT_FIELD = "transaction_number string"
_RECEIPT_LINE_FIELDS = f"{_RECEIPT_FIELD}, {_LINE_FIELDS}"
_HEADER_DATE_FIELDS = """
    st_transaction_date date, st_year string, st_month string, st_day string, st_dayname string,
    st_week string"""
_CALENDAR_FIELDS = "year string, month string, day string, dayname string, week string"
_ORDER_FIELDS = "sales_date date, cash_register_id string, order_id bigint"
_TICKET_FIELDS = f"{_ORDER_FIELDS}, branch_id string, micros_transaction_number string"
_ORDER_DETAIL_FIELDS = (
    "dorder_ordertxt string, pdisc bigint, price double, dorder_upref string"
)
_ORDERED_ITEM_FIELDS = f"plu string, {_ORDER_DETAIL_FIELDS}, dorder_receiveon date"
_SERVICE_FIELDS = (
    "dtype string, timetrans string, datetime_trans timestamp_ntz, type_trans string"
)
_DISCOUNT_FIELDS = """
    disc_time date, flag_void bigint, copy_date timestamp_ntz, copy_date_time string, transaction_date date"""
_DISCOUNT_BY_DAY_FIELDS = """
    disc_time date, flag_void bigint, copy_date date, copy_date_time string, transaction_date date"""
_TENDER_FIELDS = "paid_payment_description string, paid_types string, card_code string"
_PAYMENT_FIELDS = (
    f"{_RECEIPT_FIELD}, payment_types bigint, paid_paid_amount double, {_TENDER_FIELDS}"
)
_ITEM_FIELDS = (
    "item_burui string, item_article_code string, item_long_description string"
)

# Sales facts

_SALES_LINE_FIELDS = f"{_RECEIPT_LINE_FIELDS}, part_disc boolean, {_HEADER_DATE_FIELDS}, branch_id string, {_ORDER_FIELDS}"
_SALES_PARTITION_COLUMNS = ("st_year", "st_month")

SALES_DETAIL_FACT = Table(
    "sales_detail_fact",
    f"{_SALES_LINE_FIELDS}, {_ORDER_DETAIL_FIELDS}, {_SERVICE_FIELDS}, {_DISCOUNT_FIELDS}",
    _SALES_PARTITION_COLUMNS,
    appended=True,
)
SALES_FACT_BY_PERIOD = Table(
    "sales_fact_by_period",
    f"{SALES_DETAIL_FACT.ddl}, extract_date date",
    ("extract_date",),
)
SALES_DETAIL_EXPORT = Table(
    "sales_detail_export",
    f"{_SALES_LINE_FIELDS}, {_ORDER_DETAIL_FIELDS}, dorder_receiveon date, {_SERVICE_FIELDS}, {_DISCOUNT_BY_DAY_FIELDS}",
)
SALES_DETAIL_MERGED = Table(
    "sales_detail_merged",
    f"""{_SALES_LINE_FIELDS}, receiveon date, dorder_ordertxt string, pdisc bigint, dorder_upref string,
    dorder_receiveon date, {_SERVICE_FIELDS}, {_DISCOUNT_BY_DAY_FIELDS}""",
    _SALES_PARTITION_COLUMNS,
)
REPEATED_LINES = Table(
    "sales_detail_repeats", f"{_RECEIPT_FIELD}, stdetail_seq bigint, fact_rows bigint"
)
RESTATED_SALES_FACT = Table(
    "restated_sales_fact",
    f"{SALES_DETAIL_FACT.ddl}, first_extract date",
    ("first_extract",),
)
SALES_RESTATEMENTS = Table(
    "sales_restatements",
    """extract_date date, st_transaction_date date, rows_added bigint, rows_removed bigint, receipts bigint,
    net_change double""",
    ("extract_date",),
    sparse=True,
)
RECEIPT_SUMMARIES = Table(
    "receipt_summaries",
    f"""{_RECEIPT_FIELD}, st_transaction_date date, st_branch_id string, branch_sap string, st_cashier_id bigint,
    st_customer_id string, st_flag_return bigint, st_net_price double, st_tax double, st_total_discount double,
    st_total_paid double, line_count bigint, quantity double, lines_net double, payments bigint,
    payments_total double, main_payment_type bigint, order_lines bigint, dtype string,
    first_action_at timestamp_ntz, staff_discount boolean, month date""",
    ("month",),
)

# Order facts

_ORDER_LINE_FIELDS = f"qty double, {_ORDER_DETAIL_FIELDS}, dorder_receiveon date, {_SERVICE_FIELDS}, {_DISCOUNT_FIELDS}"
_BRANCH_PAIR_FIELDS = f"{_RECEIPT_LINE_FIELDS}, part_disc boolean, sbu bigint, branch_id string, {_ORDER_FIELDS}, order_idx bigint, {_ORDER_LINE_FIELDS}"

ORDER_FACT_BY_LINE = Table(
    "order_fact_by_line",
    f"{_RECEIPT_LINE_FIELDS}, part_disc boolean, sbu bigint, {_CALENDAR_FIELDS}, branch_id string, {_ORDER_FIELDS}, {_ORDER_LINE_FIELDS}",
)
ORDER_FACT_BY_BRANCH = Table(
    "order_fact_by_branch", f"{_BRANCH_PAIR_FIELDS}, copies bigint"
)
ORDER_FACT_MULTIPLIED = Table(
    "order_fact_multiplied", f"{_BRANCH_PAIR_FIELDS}, {_CALENDAR_FIELDS}"
)
ORDER_TICKET_FACT = Table(
    "order_ticket_fact", f"{_RECEIPT_FIELD}, {_TICKET_FIELDS}, {_ORDERED_ITEM_FIELDS}"
)
ORDER_DETAIL_FACT = Table(
    "order_detail_fact",
    f"""{ORDER_TICKET_FACT.ddl}, qty double, stdetail_qty double, stdetail_net_price double, sbu bigint,
    {_CALENDAR_FIELDS}""",
)

# Payment facts

PAID_FACT = Table(
    "paid_fact",
    f"{_PAYMENT_FIELDS}, {_TICKET_FIELDS}, {_ORDERED_ITEM_FIELDS}, {_SERVICE_FIELDS}",
)
PAID_ITEM_FACT = Table(
    "paid_item_fact",
    f"""{_PAYMENT_FIELDS}, st_transaction_year string, st_transaction_month string, st_transaction_day string,
    st_transaction_dayname string, st_transaction_week string, {_TICKET_FIELDS}, {_ORDERED_ITEM_FIELDS}, {_SERVICE_FIELDS},
    item_plu string, {_ITEM_FIELDS}""",
)

# Single-feed tables

TRANSACTION_FACT = Table(
    "transaction_fact",
    f"""{_RECEIPT_FIELD}, st_cashier_id bigint, st_customer_id string, st_spending_program_id string,
    {_HEADER_DATE_FIELDS}, st_total_discount double, st_branch_id string, st_cash_register_id bigint,
    st_total_paid double, st_net_price double, st_tax double, st_flag_return bigint,
    st_register_return bigint, st_trans_date_return date, st_trans_num_return string, st_trans_time string,
    st_store_type string, st_receiveon date""",
    _SALES_PARTITION_COLUMNS,
)
CURRENT_TRANSACTIONS = Table(
    "current_transactions",
    f"{TRANSACTION_FACT.ddl}, first_step bigint",
    ("first_step",),
)
SERVICE_TYPE_FACT = Table(
    "service_type_fact",
    f"{_RECEIPT_FIELD}, dtype string, sales_date date, timetrans string, type_trans string, branch_id string",
)
STAFF_DISCOUNT_FACT = Table(
    "staff_discount_fact",
    f"card_no string, {_RECEIPT_FIELD}, plu string, branch_id string, {_DISCOUNT_FIELDS}, part_disc boolean",
)
ORDER_RECORDS = Table(
    "order_records",
    f"""{_ORDER_FIELDS}, order_idx bigint, plu string, qty double, {_ORDER_DETAIL_FIELDS}, branch_id string,
    dorder_receiveon date""",
)
RECEIPT_DATA_SET = Table(
    "receipt_data_set",
    f"""feed string, {_RECEIPT_FIELD}, st_cashier_id bigint, st_customer_id string, st_transaction_date date,
    st_branch_id bigint, st_total_discount double, st_total_paid double, st_net_price double, st_tax double,
    paid_payment_type bigint, paid_paid_amount double, stdetail_seq bigint, stdetail_plu string,
    stdetail_price double, stdetail_qty double, stdetail_discount_percentage bigint,
    stdetail_extradisc_pct bigint, stdetail_net_price double""",
)
TICKET_RECORDS = Table(
    "ticket_records", f"{_RECEIPT_FIELD}, {_TICKET_FIELDS}, receiveon date"
)
PERIOD_LINES = Table(
    "period_lines",
    f"{_RECEIPT_LINE_FIELDS}, source_path string, period_start date",
    ("period_start",),
)

# Master data

BRANCH_MASTER = Table(
    "branch_master",
    "branch_id string, branch_sap string, branch_name string, branch_profile bigint",
)
PAYMENT_MASTER = Table("payment_master", f"payment_types bigint, {_TENDER_FIELDS}")
ITEM_MASTER = Table("item_master", f"plu string, {_ITEM_FIELDS}")
ITEM_PRICE_LIST = Table(
    "item_price_list",
    """branch_id string, plu string, item_class string, item_burui string, dp2 string, supplier_code string,
    splu string, item_description string, normal_price double, current_price string, disc_percent double,
    minqty4disc double, point double, constraint_qty double, constraint_amt double, constraint_point double,
    constraint_flag double, point_item_flag double, point_spending_flag double, get_class_flag double,
    flag bigint, margin double, last_update timestamp_ntz, unit_of_measure string, item_article_code string,
    item_long_description string, brand string, package double, perishable bigint, store_type bigint""",
)

# Finance reports

_REPORT_CALENDAR_FIELDS = """
    date_year string, date_month string, date_day string, date_dayname string, date_weeks string"""
_REPORT_DATE_FIELDS = f"date date, {_REPORT_CALENDAR_FIELDS}"

DAILY_DISCOUNTS = Table(
    "daily_discounts",
    f"""discount_type string, percent bigint, total bigint, percent_of_total bigint, count bigint,
    average double, {_REPORT_DATE_FIELDS}""",
)
DISTINCT_DISCOUNTS = Table("distinct_discounts", DAILY_DISCOUNTS.ddl)
DAILY_TENDERS = Table(
    "daily_tenders",
    f"tender_type string, total double, percent_of_total double, count bigint, average double, {_REPORT_DATE_FIELDS}",
)
STORE_KPIS = Table(
    "store_kpis",
    f"""store_code string, location string, net_sales bigint, prep_cost bigint, labor_cost double,
    margin bigint, fc_percent bigint, lc_percent bigint, checks bigint, per_check double, voids bigint,
    {_REPORT_DATE_FIELDS}""",
)
ORDER_TYPE_SALES = Table(
    "order_type_sales",
    f"""location_name string, location_reference string, order_type_name string,
    sales_net_vat_after_disc bigint, store_code string, {_REPORT_DATE_FIELDS}""",
)
TAKEAWAY_FEES = Table(
    "takeaway_fees",
    f"""discount_total bigint, family_group_name string, gross_sales_after_disc bigint, location_name string,
    location_reference bigint, menu_item_name string, order_type_name string, sales_count bigint,
    sales_total bigint, store_code string, {_REPORT_DATE_FIELDS}""",
)
SALES_MIX = Table(
    "sales_mix",
    f"""item string, family_group string, major_group string, gross_sales bigint, item_discounts bigint,
    sales_less_item_disc bigint, percent_sales double, qty_sold bigint, percent_qty_sold double,
    average_price double, {_REPORT_DATE_FIELDS}""",
)
BUDGET = Table(
    "budget",
    f"""store_code string, store string, date_opened date, {_REPORT_CALENDAR_FIELDS}, sqm double, type_store string,
    location string, store_status string, year bigint, month bigint, sales double, days bigint, adt bigint,
    at bigint, transaction bigint""",
)
FORECAST = Table(
    "forecast",
    """site string, store string, city string, type_of_store string, om string, dm string, total_days bigint,
    sales bigint, trx bigint, adt bigint, at bigint, month string, year bigint""",
)
STORE_LIST = Table(
    "store_list",
    ", ".join(
        [
            *(f"{name} string" for name in STORES.columns if name != "opening_date"),
            "opening_date date",
            *(f"{name} string" for name in STORES.calendar),
        ]
    ),
)
STORE_HISTORY = Table(
    "store_history",
    ", ".join(
        [
            "site_code string, version bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, revisions bigint",
            *(
                f"{name} string"
                for name in STORES.columns
                if name not in ("site_code", "opening_date")
            ),
            "opening_date date",
        ]
    ),
)
STORE_SCORECARD = Table(
    "store_scorecard",
    """store_code string, month date, store_name string, region_name string, district_name string,
    net_sales bigint, prep_cost bigint, labor_cost double, margin bigint, checks bigint, margin_share double,
    order_type_sales bigint, top_order_type string, takeaway_fees bigint""",
)

# Delivered files

DELIVERED_FILES = Table(
    "delivered_files",
    "file_id bigint, path string, target_name string, data_set string, size_bytes bigint",
)
REPORT_ROUTES = Table(
    "report_routes",
    "file_id bigint, path string, data_set string, target_name string, status string, published boolean",
)

# Streaming output tables

LANDED_LINES = Table(
    "landed_lines", f"file_id bigint, line_no bigint, {_RECEIPT_LINE_FIELDS}"
)
LABELLED_PAYMENTS = Table(
    "labelled_payments", f"{_PAYMENT_FIELDS}, seq bigint, known_type boolean"
)
DISTINCT_TICKETS = Table(
    "distinct_tickets", ", ".join(f"{name} string" for name in TICKETS.fields)
)
MATCHED_ORDERS = Table("matched_orders", f"{ORDER_TICKET_FACT.ddl}, receiveon date")
DAILY_BRANCH_TOTALS = Table(
    "daily_branch_totals",
    """st_branch_id string, st_transaction_date date, receipts bigint, net_sales double, tax double,
    discount double""",
    ("st_transaction_date",),
    sparse=True,
)
TILL_ACTIVITY = Table(
    "till_activity",
    "window_start timestamp_ntz, window_end timestamp_ntz, type_trans string, actions bigint, day date",
    ("day",),
    sparse=True,
)

# Quarantine tables

_REJECTED_LINE_FIELDS = (
    "path string, line_no bigint, problem string, bad_column string, line string"
)

FEED_QUARANTINE = Table(
    "quarantine/feeds",
    "feed string, bad_column string, bad_value string, bad_fields bigint, raw_line string, extract_date date",
    sparse=True,
)
DUMP_QUARANTINE = Table(
    "quarantine/order_dump", "line string, bad_column string", sparse=True
)


def get_period_table(table: Table) -> Table:
    """Return the table that accumulates the rows of ``table``, partitioned by extract date."""
    return Table(
        f"periods/{table.name}", f"{table.ddl}, extract_date date", ("extract_date",)
    )


def get_control_totals_table(table: Table) -> Table:
    """Return the table of per-extract control totals for period loads of ``table``."""
    ddl = "fact string, extract_date date, branch_id string, fact_rows bigint, receipts bigint, amount double"
    return Table(f"control_totals/{table.name}", ddl, ("extract_date",), sparse=True)


def get_rejected_rows_table(table: Table) -> Table:
    """Return the quarantine table for feed rows rejected while loading ``table``."""
    return Table(
        f"quarantine/{table.name}",
        FEED_QUARANTINE.ddl,
        sparse=True,
        appended=table.appended,
    )


def get_rejected_lines_table(table: Table) -> Table:
    """Return the quarantine table for lines of landed files rejected while loading ``table``."""
    return Table(
        f"quarantine/{table.name}",
        f"file_id bigint, {_REJECTED_LINE_FIELDS}",
        sparse=True,
    )


def get_rejected_file_lines_table(table: Table) -> Table:
    """Return the quarantine table for rejected lines from files identified only by path, with no ``file_id``."""
    return Table(f"quarantine/{table.name}", _REJECTED_LINE_FIELDS, sparse=True)
