"""The landing bucket as a table with one row per whole file."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.sources.arrivals import stream_parquet, create_stream_reader
from tillhouse.sources.delimited import (
    extract_data_lines_with_dropped_bytes,
    read_text,
    extract_text_data_lines,
)
from tillhouse.sources.feed_layouts import Feed

LANDING_TABLE = "landing_files.parquet"
LANDING_SCHEMA = "file_id bigint, path string, landed_at timestamp_ntz, title string, date_text string, content binary"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Lists the path, title and date cell of inbox reports when the bucket is a plain folder.
MANIFEST = "manifest.csv"
EXTRACTS_FOLDER = "pos/"
_SCHEME_AND_HOST_PATTERN = "^[^:]+:(//[^/]*)?"


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """Read ``landing_files.parquet`` under ``location``, falling back to a recursive read of its files."""
    if _has_landing_table(spark, location):
        return spark.read.schema(LANDING_SCHEMA).parquet(
            storage.join(location, LANDING_TABLE)
        )
    return _read_folders(spark, location, [location])


def read_landing_folders(
    spark: SparkSession, location: str, folders: Sequence[str]
) -> DataFrame:
    """Read the landed files whose path starts with one of ``folders``, without listing other folders."""
    if _has_landing_table(spark, location):
        in_folders = reduce(
            or_, [F.col("path").startswith(folder) for folder in folders], F.lit(False)
        )
        return read_landing(spark, location).filter(in_folders)
    return _read_folders(spark, location, _existing_folders(spark, location, folders))


def read_landed_lines(
    spark: SparkSession, location: str, folders: Sequence[str], path_filter: Column
) -> DataFrame:
    """Read the data lines of the files in ``folders`` whose ``path`` satisfies ``path_filter``.

    Returns ``file_id``, ``path``, ``line_no``, ``line`` and its ``dropped_bytes``. A plain file is split across
    tasks; a file in the landing table is a single value, so one task reads all of it.
    """
    if _has_landing_table(spark, location):
        return _extract_lines_from_content(
            read_landing_folders(spark, location, folders).filter(path_filter)
        )
    return _read_lines_from_paths(
        spark, location, _existing_folders(spark, location, folders), path_filter
    )


def stream_landing_folder(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Stream the landed files whose path starts with ``folder``. Read each micro-batch with ``read_batch_lines``."""
    if _has_landing_table(spark, location):
        files_df = stream_parquet(
            spark, storage.join(location, LANDING_TABLE), LANDING_SCHEMA
        )
        return files_df.filter(F.col("path").startswith(folder))
    reader = create_stream_reader(spark).format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files_df = reader.load(storage.join(location, folder), recursiveFileLookup=True)
    return files_df.select(_relative_path(spark, location).alias("path"))


def read_batch_lines(batch_df: DataFrame, location: str) -> DataFrame:
    """Like ``read_landed_lines``, for one micro-batch. The files-per-batch setting bounds the paths collected."""
    if "content" in batch_df.columns:
        return _extract_lines_from_content(batch_df)
    paths = [
        storage.join(location, storage.literal_pattern(row.path))
        for row in batch_df.collect()
    ]
    return _read_lines_from_paths(batch_df.sparkSession, location, paths, F.lit(True))


def file_path() -> Column:
    """Return the absolute path of a row's source file, without scheme or host."""
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def file_name() -> Column:
    """Return the last segment of a landed file's path."""
    return F.substring_index("path", "/", -1)


def is_export_of(feed: Feed) -> Column:
    """Return whether the file name identifies an export of ``feed``."""
    return file_name().contains(f"_{feed.name}_")


def _read_folders(spark: SparkSession, location: str, paths: list[str]) -> DataFrame:
    reader = (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    files_df = _with_file_metadata(reader.load(paths), location)
    manifest_path = storage.join(location, MANIFEST)
    if not storage.exists(spark, manifest_path):
        return files_df.withColumns(
            dict.fromkeys(("title", "date_text"), F.lit(None).cast("string"))
        )
    manifest_df = spark.read.csv(
        manifest_path,
        "path string, title string, date_text string",
        header=True,
        escape='"',
    )
    deduplicated_df = manifest_df.groupBy("path").agg(
        F.max(F.struct("title", "date_text")).alias("cells")
    )
    return files_df.join(deduplicated_df.select("path", "cells.*"), "path", "left")


def _has_landing_table(spark: SparkSession, location: str) -> bool:
    return storage.exists(spark, storage.join(location, LANDING_TABLE))


def _existing_folders(
    spark: SparkSession, location: str, folders: Sequence[str]
) -> list[str]:
    if not storage.exists(spark, location):
        raise FileNotFoundError(location)
    paths = {storage.join(location, folder) for folder in folders}
    return [path for path in paths if storage.exists(spark, path)]


def _extract_lines_from_content(files_df: DataFrame) -> DataFrame:
    return extract_data_lines_with_dropped_bytes(
        files_df.select("file_id", "path", "content")
    )


def _read_lines_from_paths(
    spark: SparkSession, location: str, paths: list[str], path_filter: Column
) -> DataFrame:
    text_df = read_text(spark.read.option("recursiveFileLookup", True), paths)
    text_df = text_df.select(
        "value", "_metadata", _relative_path(spark, location).alias("path")
    ).filter(path_filter)
    return extract_text_data_lines(
        text_df, F.xxhash64("path").alias("file_id"), "path", numbered=True
    )


def _with_file_metadata(files_df: DataFrame, location: str) -> DataFrame:
    """Return ``binaryFile`` content with its path relative to ``location``, a path hash as ID, and its landing time."""
    path = _relative_path(files_df.sparkSession, location)
    return files_df.select(
        F.xxhash64(path).alias("file_id"),
        path.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        "content",
    )


def _relative_path(spark: SparkSession, location: str) -> Column:
    """Derive the relative path from file metadata, so that path filters prune files without opening them."""
    root = re.sub(
        _SCHEME_AND_HOST_PATTERN, "", storage.qualify_path(spark, location)
    ).rstrip("/")
    return F.substr(file_path(), F.lit(len(root) + 2))
