"""Back-office finance reports: their landing folders, record layouts and readers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import calendar_column_names, with_calendar_columns
from tillhouse.functions.fields import (
    DIGITS_OR_NULL,
    INTEGER,
    LEADING_DATE,
    NUMBER,
    UNUSED,
    TEXT,
    TRIMMED,
    ROUNDED_TWO_PLACES,
    ROUNDED_INTEGER,
    absolute,
    formatted_date,
    optional,
)
from tillhouse.scratch import Workspace
from tillhouse.sources.delimited import (
    extract_data_lines,
    parse_lines,
    parse_validated_lines,
)
from tillhouse.sources.landing import read_landing_folders
from tillhouse.sources.layout import Layout, ParseResult
from tillhouse.sources.quoted_csv import parse_csv

# Sorting by these columns orders the revisions of a record from oldest to latest.
REVISION_ORDER = ("landed_at", "file_id", "line_no")
_FILE_COLUMNS = ("file_id", "path", "landed_at", "content")


@dataclass(frozen=True, eq=False)
class Report(Layout):
    """A comma-separated report that lands in a folder named after it.

    With ``headers`` it is standard CSV read by header name; without, it is unquoted and read by position.
    ``dated_by`` names the date field from which the calendar columns are derived.
    """

    dated_by: str | None = "date"
    calendar: tuple[str, ...] = calendar_column_names("date_", week="weeks")
    headers: Mapping[str, str] | None = None

    @property
    def folder(self) -> str:
        return f"{self.name}/"

    def read(
        self, spark: SparkSession, location: str, exact: Sequence[str] = ()
    ) -> ParseResult:
        """Parse this report's landing folder into typed and rejected rows, with source file and line number."""
        files_df = read_landing_folders(spark, location, [self.folder]).select(
            *_FILE_COLUMNS
        )
        if self.headers:
            return self.dated(parse_csv(files_df, self, self.headers))
        return self.dated(parse_lines(extract_data_lines(files_df), self, ",", exact))

    def dated(self, parsed: ParseResult) -> ParseResult:
        if not self.dated_by:
            return parsed
        return parsed._replace(
            rows=with_calendar_columns(parsed.rows, self.dated_by, self.calendar)
        )


def read_reports(
    spark: SparkSession, location: str, reports: Sequence[Report], workspace: Workspace
) -> list[ParseResult]:
    """Read each of ``reports`` like ``Report.read``, decoding and validating all positional reports in one pass."""
    positional_reports = [report for report in reports if not report.headers]
    files_df = read_landing_folders(
        spark, location, [report.folder for report in positional_reports]
    ).select(*_FILE_COLUMNS)
    checks = [
        F.when(
            F.col("report") == report.name,
            F.col("line").rlike(report.line_pattern(",")),
        )
        for report in positional_reports
    ]
    lines_df = extract_data_lines(
        files_df.withColumn("report", F.substring_index("path", "/", 1))
    )
    lines_df = workspace.store(
        lines_df.withColumn("is_valid", F.coalesce(*checks, F.lit(False))),
        partition_by=["report"],
    )

    def parse_report(report: Report) -> ParseResult:
        report_df = lines_df.filter(F.col("report") == report.name)
        valid_df, invalid_df = (
            report_df.filter(condition).drop("report", "is_valid")
            for condition in ("is_valid", "NOT is_valid")
        )
        return report.dated(parse_validated_lines(valid_df, invalid_df, report, ","))

    return [
        report.read(spark, location) if report.headers else parse_report(report)
        for report in reports
    ]


DISCOUNTS = Report(
    "discounts",
    {
        "discount_type": TRIMMED,
        "percent": optional(ROUNDED_INTEGER),
        "total": absolute(INTEGER),
        "percent_of_total": absolute(ROUNDED_INTEGER),
        "count": INTEGER,
        "average": absolute(ROUNDED_TWO_PLACES),
        "date": formatted_date("M/d/yyyy"),
    },
)

TENDERS = Report(
    "tenders",
    {
        "tender_type": TRIMMED,
        "total": NUMBER,
        "percent_of_total": NUMBER,
        "count": INTEGER,
        "average": NUMBER,
        "date": formatted_date("M/d/yyyy"),
    },
)

STORE_KPIS = Report(
    "kpi",
    {
        "store_code": TRIMMED,
        "location": TRIMMED.then("nullif({}, '')"),
        "date": formatted_date("M-d-yyyy"),
        "net_sales": absolute(ROUNDED_INTEGER),
        "prep_cost": INTEGER,
        "labor_cost": INTEGER.then("CAST({} AS double)"),
        "margin": INTEGER,
        "fc_percent": INTEGER,
        "lc_percent": INTEGER,
        "checks": INTEGER,
        "per_check": absolute(ROUNDED_TWO_PLACES),
        "voids": absolute(INTEGER),
    },
)

ORDER_TYPES = Report(
    "order_types",
    {
        "date": formatted_date("yyyy-M-d"),
        "location_name": TRIMMED,
        "location_reference": TRIMMED,
        "order_type_name": TRIMMED,
        "sales_net_vat_after_disc": absolute(INTEGER),
        "store_code": TRIMMED,
    },
)

TAKEAWAY_FEES = Report(
    "takeaway",
    {
        "date": formatted_date("yyyy-M-d"),
        "discount_total": absolute(INTEGER),
        "family_group_name": TRIMMED,
        "gross_sales_after_disc": absolute(INTEGER),
        "location_name": TRIMMED,
        "location_reference": INTEGER,
        "menu_item_name": TRIMMED,
        "order_type_name": TRIMMED,
        "sales_count": absolute(INTEGER),
        "sales_total": absolute(INTEGER),
        "store_code": TRIMMED,
    },
)

SALES_MIX = Report(
    "sales_mix",
    {
        "item": TRIMMED,
        "family_group": TRIMMED,
        "major_group": TRIMMED,
        "gross_sales": DIGITS_OR_NULL,
        "item_discounts": absolute(INTEGER),
        "sales_less_item_disc": INTEGER,
        "percent_sales": ROUNDED_TWO_PLACES,
        "qty_sold": ROUNDED_INTEGER,
        "percent_qty_sold": ROUNDED_TWO_PLACES,
        "average_price": ROUNDED_TWO_PLACES,
        "date": formatted_date("M/d/yyyy"),
    },
)

BUDGET = Report(
    "budget",
    {
        "store_code": TRIMMED,
        "store": TRIMMED,
        "date_opened": formatted_date("d/M/yyyy", "yyyy-M-d"),
        "sqm": optional(NUMBER),
        "type_store": TRIMMED,
        "location": TRIMMED,
        "store_status": TRIMMED,
        "year": INTEGER,
        "month": INTEGER,
        "sales": absolute(NUMBER),
        "days": optional(INTEGER),
        "adt": optional(absolute(ROUNDED_INTEGER)),
        "at": absolute(ROUNDED_INTEGER),
        "transaction": absolute(ROUNDED_INTEGER),
    },
    dated_by="date_opened",
)

FORECAST = Report(
    "forecast",
    {
        "site": TRIMMED,
        "store": TRIMMED,
        "city": TRIMMED,
        "type_of_store": TRIMMED,
        "om": TRIMMED,
        "dm": TRIMMED,
        "total_days": INTEGER,
        "sales": optional(ROUNDED_INTEGER),
        "trx": ROUNDED_INTEGER,
        "adt": ROUNDED_INTEGER,
        "at": ROUNDED_INTEGER,
        "month": TRIMMED,
        "year": INTEGER,
    },
    dated_by=None,
)

# Maps each store list header to its column name.
_STORE_HEADERS = {
    "No.": "no",
    "Site Code": "site_code",
    "Store Name": "store_name",
    "City": "city",
    "Type": "type",
    "Region No.": "region_no",
    "Region Name": "region_name",
    "District No.": "district_no",
    "District Name": "district_name",
    "Opening Date": "opening_date",
    "Address": "address",
    "Telephone": "telephone",
    "Email": "email",
    "ID SM": "id_sm",
    "STORE MANAGER": "store_manager",
    "SM HP Number": "sm_hp_number",
    "Operational Hours Store for Dine in": "operational_hours_store_for_dine_in",
    "Operational Hours Store for take away": "operational_hours_store_for_take_away",
    "Community Store": "community_store",
    "DriveThru": "drive_thru",
    "Reserve": "reserve",
    "Nitro": "nitro",
    "Coffee Forward": "coffee_forward",
    "Delivery Store": "delivery_store",
    "Ice Cream": "ice_cream",
    "Soda Bar": "soda_bar",
    "MPOS": "mpos",
    "Masterclass": "masterclass",
    "Digital Menu Board": "digital_menu_board",
    "2 Machines": "two_machines",
    "Cashless": "cashless",
    "ESB": "esb",
    "Food App": "food_app",
}

STORES = Report(
    "stores",
    {
        **dict.fromkeys(_STORE_HEADERS.values(), TEXT),
        "no": UNUSED,
        "opening_date": LEADING_DATE,
    },
    dated_by="opening_date",
    calendar=calendar_column_names("opening_date_", week="weeks"),
    headers=_STORE_HEADERS,
)
