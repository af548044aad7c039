"""Helpers for creating small DataFrames and collecting them as Python values."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of ``columns`` (all columns by default)."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())
