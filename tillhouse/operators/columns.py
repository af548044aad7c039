"""Add a column that is expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating ``value`` once per row even if downstream filters reference it.

    Spark inlines each column's full expression when it pushes a predicate below a projection. Producing the
    column with a generator blocks that pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
