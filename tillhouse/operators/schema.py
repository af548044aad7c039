"""Conform DataFrames to a declared schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.text import quoted


class SchemaMismatch(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    *,
    allow_missing: bool = False,
    allow_undeclared: bool = False,
    allow_casts: bool = False,
) -> DataFrame:
    """Return ``rows`` with exactly the columns in ``schema``, in schema order.

    Any mismatch raises ``SchemaMismatch`` before data is read, unless the corresponding ``allow_*`` flag is set.
    When allowed, missing columns are filled with null, undeclared ones are dropped, and mismatched types are cast.
    """
    actual_types = dict(rows.dtypes)
    declared_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = {
        "missing": [
            name
            for name in declared_types
            if name not in actual_types and not allow_missing
        ],
        "undeclared": [
            name
            for name in actual_types
            if name not in declared_types and not allow_undeclared
        ],
        "mistyped": [
            f"{name} ({actual_types[name]}, declared {dtype})"
            for name, dtype in declared_types.items()
            if actual_types.get(name, dtype) != dtype and not allow_casts
        ],
    }
    if any(mismatches.values()):
        raise SchemaMismatch(
            "; ".join(
                f"{category} columns: {', '.join(names)}"
                for category, names in mismatches.items()
                if names
            )
        )

    def build_column_expr(name: str, dtype: str) -> str:
        if actual_types.get(name) == dtype:
            return quoted(name)
        return f"CAST({quoted(name) if name in actual_types else 'NULL'} AS {dtype}) AS {quoted(name)}"

    return rows.selectExpr(
        *[build_column_expr(name, dtype) for name, dtype in declared_types.items()]
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    return conform_to_schema(
        spark.range(0).select().limit(0), schema, allow_missing=True
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
