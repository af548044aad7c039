"""Load feeds from arbitrary file paths, and deliver extract files with their filename prefix removed."""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage, tables
from tillhouse.functions.text import filled
from tillhouse.jobs.loading import write_with_quarantine
from tillhouse.jobs.routing import delivery_name
from tillhouse.operators.schema import empty_dataframe, union_by_name
from tillhouse.scratch import Workspace, materialize_with_metrics
from tillhouse.session import run_concurrently
from tillhouse.sinks.files import write_files
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.delimited import parse_lines, read_text, extract_text_data_lines
from tillhouse.sources.feed_layouts import (
    LINES,
    RECEIPT_KEY,
    TICKETS,
    Feed,
    parse_feed_assignments,
)
from tillhouse.sources.landing import EXTRACTS_FOLDER, file_path, read_landing_folders
from tillhouse.sources.reexports import SEPARATOR

REEXPORTED_FEEDS = {LINES: f"{LINES.name}_*.txt", TICKETS: f"{TICKETS.name}_*.txt"}
_COUNT_COLUMNS = ["loaded_rows", "rejected_rows", "receipts"]


def load_feed_files(
    spark: SparkSession, source: str, output: str | None = None, *, paths: Sequence[str]
) -> DataFrame:
    """Overwrite the typed table of each feed in ``paths``, given as FEED=PATH, and return per-file counts.

    Each path is a file, folder or glob, either absolute or relative to ``source``. If any path matches no files,
    the job fails before modifying any table. Files without data lines are omitted from the result.
    """
    resolved_paths = {
        feed: storage.resolve(source, path)
        for feed, path in parse_feed_assignments(paths).items()
    }
    return _load_feeds(Warehouse(spark, output), resolved_paths)


def deliver_and_load_feeds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    names: Sequence[str] = (),
) -> DataFrame:
    """Deliver the bucket's extract files without their prefix, load them by filename, and return per-file counts.

    Files are written to ``delivered/feeds/<file id>/<name>`` to avoid name collisions. ``names`` holds FEED=PATTERN
    entries, where ``*`` is a wildcard, and each must match a file. By default, receipt lines and tickets are loaded
    if they are present in the bucket.
    """
    warehouse = Warehouse(spark, output)
    patterns = parse_feed_assignments(names) or REEXPORTED_FEEDS
    files = read_landing_folders(spark, source, [EXTRACTS_FOLDER]).withColumn(
        "target_name", delivery_name()
    )
    feed_name_exprs = [
        F.when(F.col("target_name").rlike(_glob_to_regex(pattern)), feed.name)
        for feed, pattern in patterns.items()
    ]
    listing, metrics = materialize_with_metrics(
        files.select(
            "file_id", "target_name", F.coalesce(*feed_name_exprs).alias("feed")
        ),
        feeds=F.collect_set("feed"),
    )

    delivery_folder = warehouse.path("delivered", "feeds")
    deliverable_files = files.filter("target_name NOT IN ('', '.', '..')")
    write_files(
        deliverable_files.withColumn(
            "name", F.concat_ws("/", "file_id", "target_name")
        ),
        delivery_folder,
    )
    paths = {
        feed: storage.join(
            delivery_folder,
            "*",
            "*".join(map(storage.literal_pattern, pattern.split("*"))),
        )
        for feed, pattern in patterns.items()
        if names or feed.name in metrics["feeds"]
    }
    counts = _load_feeds(warehouse, paths).withColumn(
        "file_id", F.expr("bigint(split_part(path, '/', -2))")
    )
    return (
        listing.join(counts, ["file_id", "feed"], "left")
        .select(*listing.columns, *_COUNT_COLUMNS)
        .fillna(0, _COUNT_COLUMNS)
    )


def _glob_to_regex(pattern: str) -> str:
    return rf"(?s)\A{'.*'.join(map(re.escape, pattern.split('*')))}\z"


def _load_feeds(warehouse: Warehouse, paths: Mapping[Feed, str]) -> DataFrame:
    spark = warehouse.spark
    for feed, path in paths.items():
        if not storage.has_files(spark, path):
            raise FileNotFoundError(f"no file of {feed.name} matches {path}")
    status_dfs = run_concurrently(
        spark,
        *[partial(_load_feed, warehouse, feed, path) for feed, path in paths.items()],
    )
    status_schema = StructType.fromDDL(
        "feed string, path string, is_loaded boolean, receipt string"
    )
    return (
        union_by_name([empty_dataframe(spark, status_schema), *status_dfs])
        .groupBy("feed", "path")
        .agg(
            F.count_if("is_loaded"),
            F.count_if(~F.col("is_loaded")),
            F.count_distinct("receipt"),
        )
        .toDF("feed", "path", *_COUNT_COLUMNS)
    )


def _load_feed(warehouse: Warehouse, feed: Feed, path: str) -> DataFrame:
    """Write a feed's typed and quarantine tables, and return the load status of each row."""
    spark = warehouse.spark
    with Workspace(spark) as workspace:
        lines = extract_text_data_lines(
            read_text(spark.read, path), file_path().alias("path"), numbered=True
        )
        valid_df, rejected_df = parse_lines(
            workspace.store(lines.drop("dropped_bytes")), feed, SEPARATOR
        )
        table = Table(
            f"typed_feeds/{feed.name}",
            ", ".join(f"`{name}` {dtype}" for name, dtype in valid_df.dtypes),
        )
        quarantine_table = tables.get_rejected_file_lines_table(table)
        valid_df = write_with_quarantine(
            spark,
            lambda: warehouse.replace(table, valid_df),
            lambda: warehouse.replace(quarantine_table, rejected_df),
        )
    receipt_key = filled(RECEIPT_KEY) if RECEIPT_KEY in feed.fields else F.lit(None)
    status_dfs = [
        valid_df.select(
            "path", F.lit(True).alias("is_loaded"), receipt_key.alias("receipt")
        ),
        warehouse.read(quarantine_table).select(
            "path", F.lit(False).alias("is_loaded")
        ),
    ]
    return union_by_name(status_dfs).withColumn("feed", F.lit(feed.name))
