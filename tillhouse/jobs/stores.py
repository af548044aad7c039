"""Jobs that build the store tables from back-office reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.analytics.measures import truncate_to_month
from tillhouse.functions.amounts import safe_divide, sum_columns
from tillhouse.functions.text import is_non_empty
from tillhouse.jobs.loading import write_with_quarantine
from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.reports import (
    ORDER_TYPES,
    REVISION_ORDER,
    STORE_KPIS,
    STORES,
    TAKEAWAY_FEES,
    Report,
)

_STORE_MONTH_KEYS = ["store_code", "month"]


def load_store_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the SCD Type 2 history of each store's district, manager and features.

    Each store list revision that changes a site's attributes opens a new version and closes the previous one.
    A site missing from a later list keeps its last version open.
    """
    warehouse = Warehouse(spark, output)
    table = tables.STORE_HISTORY
    valid_df, rejected_df = STORES.read(spark, source)
    return write_with_quarantine(
        spark,
        lambda: warehouse.replace(table, _build_store_versions(valid_df)),
        lambda: warehouse.replace(
            tables.get_rejected_lines_table(table), rejected_df.drop("landed_at")
        ),
    )


def load_store_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the scorecard of each store's monthly sales, costs, margin, top order type and take-away fees.

    Records are deduplicated across uploads. Store names come from each store's latest entry in the store list.
    """

    def read_distinct_records(report: Report) -> DataFrame:
        return (
            report.read(spark, source)
            .rows.select(report.columns)
            .distinct()
            .withColumn("month", truncate_to_month("date"))
        )

    kpis = read_distinct_records(STORE_KPIS).groupBy(_STORE_MONTH_KEYS)
    kpis = kpis.agg(
        *sum_columns("net_sales", "prep_cost", "labor_cost", "margin", "checks")
    )
    sales_by_type = read_distinct_records(ORDER_TYPES).groupBy(
        *_STORE_MONTH_KEYS, "order_type_name"
    )
    sales_by_type = sales_by_type.agg(*sum_columns(sales="sales_net_vat_after_disc"))
    top_order_type = F.expr(
        "min(struct(-sales, order_type_name)).order_type_name AS top_order_type"
    )
    order_types_df = sales_by_type.groupBy(_STORE_MONTH_KEYS).agg(
        *sum_columns(order_type_sales="sales"), top_order_type
    )
    fees_df = (
        read_distinct_records(TAKEAWAY_FEES)
        .groupBy(_STORE_MONTH_KEYS)
        .agg(*sum_columns(takeaway_fees="sales_total"))
    )
    name_columns = ["store_name", "region_name", "district_name"]
    stores_df = max_row_per_key(
        STORES.read(spark, source).rows, ["site_code"], [*REVISION_ORDER, *name_columns]
    )

    scorecard_df = (
        kpis.join(order_types_df, _STORE_MONTH_KEYS, "full")
        .join(fees_df, _STORE_MONTH_KEYS, "full")
        .join(
            stores_df.selectExpr("site_code AS store_code", *name_columns),
            "store_code",
            "left",
        )
        .withColumn("margin_share", safe_divide("margin", "net_sales"))
    )
    return Warehouse(spark, output).replace(tables.STORE_SCORECARD, scorecard_df)


def _build_store_versions(records_df: DataFrame) -> DataFrame:
    """Build each site's SCD Type 2 versions. Window partitions hold one row per landing time of the site."""
    attributes = F.struct(*[name for name in STORES.columns if name != "site_code"])
    stores_df = records_df.filter(is_non_empty("site_code")).withColumn(
        "store", attributes
    )
    revisions_df = max_row_per_key(
        stores_df, ["site_code", "landed_at"], ["file_id", "line_no", "store"]
    )

    site_window = Window.partitionBy("site_code")
    ordered_window = site_window.orderBy("landed_at")
    changes_df = revisions_df.withColumns(
        {
            "place": F.count("*").over(ordered_window),
            "end": F.count("*").over(site_window) + 1,
            "is_same": F.lag("store").over(ordered_window).eqNullSafe(F.col("store")),
        }
    ).filter("NOT is_same")
    return changes_df.select(
        "site_code",
        F.count("*").over(ordered_window).alias("version"),
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(ordered_window), "end") - F.col("place")
        ).alias("revisions"),
        "store.*",
    )
