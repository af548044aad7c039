"""Shared corpus helpers. Operators expect an integer ``doc_id`` column and a ``text`` column, both nullable."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join(source, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def with_valid_text(documents_df: DataFrame) -> DataFrame:
    """Convert invalid UTF-8 bytes to replacement characters, for operators that decode the text."""
    return documents_df.withColumn("text", F.make_valid_utf8(text_or_empty()))


def select_binary_text(documents_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null UTF-8 bytes, and any ``extra_columns``."""
    return documents_df.select(
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        *extra_columns,
    )


def row_key(documents_df: DataFrame) -> Column:
    """Build a non-null key that matches only for identical rows, since ids may be null or duplicated."""
    metadata = F.struct(
        *[quoted(name) for name in documents_df.columns if name != "text"]
    )
    content_hash = F.xxhash64("text", F.isnull("text"), F.to_json(metadata))
    return F.concat_ws(":", "doc_id", F.hex(content_hash)).alias("row_key")


def wrap_with_row_key(documents_df: DataFrame) -> DataFrame:
    """Return each row as its ``row_key`` and a ``document`` struct, which avoids column name collisions in joins."""
    return documents_df.select(row_key(documents_df), F.struct("*").alias("document"))
