"""Helpers for monetary amounts, which are summed and compared as decimals and cast to double only for output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_columns(*columns: str, **columns_by_alias: str) -> list[Column]:
    """Return sums of ``columns`` under their original names, then of ``columns_by_alias`` aliased by keyword."""
    return [
        F.sum(column).alias(alias)
        for alias, column in [*zip(columns, columns), *columns_by_alias.items()]
    ]


def narrow_decimal(column_name: str) -> Column:
    """Cast a sum to a lower-precision decimal, because arithmetic at maximum precision would round."""
    return F.col(column_name).cast("decimal(34, 10)")


def restore_decimal(column_name: str) -> Column:
    """Cast an amount stored as a double back to a decimal."""
    return F.col(column_name).cast("decimal(26, 10)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0. Decimal division would keep only six places."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def decimals_to_double(df: DataFrame) -> DataFrame:
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
