"""Tables written incrementally in steps, where a step is an extract or a micro-batch."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.operators.schema import conform_to_schema, empty_dataframe
from tillhouse.scratch import Workspace
from tillhouse.sinks.warehouse import Table, Warehouse

_PREFIX = "step="


class StepLog:
    """A table partitioned by step number. Rewriting a step overwrites its partition, so replays are idempotent."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.spark = warehouse.spark
        self.table = table
        self.location = warehouse.claim(table.name)

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        markers = storage.glob(self.spark, storage.join(self._folder("*"), "_SUCCESS"))
        return sorted(
            int(marker.split("/")[-2].removeprefix(_PREFIX)) for marker in markers
        )

    def steps_before(self, step: int) -> list[int]:
        return [
            committed_step for committed_step in self.steps() if committed_step < step
        ]

    def write(self, step: int, df: DataFrame) -> DataFrame:
        """Overwrite the partition for ``step`` and return its rows, read back from storage."""
        writer = conform_to_schema(df, self.table.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(step), mode="overwrite")
        return self.read([step])

    def read(self, steps: Iterable[int] | None = None) -> DataFrame:
        """Read the given steps, or all committed steps by default."""
        paths = [
            self._folder(step) for step in (self.steps() if steps is None else steps)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.table.schema)
        return self.spark.read.schema(self.table.schema).parquet(*paths)

    def _folder(self, step: int | str) -> str:
        return storage.join(self.location, f"{_PREFIX}{step}")


class DayLog:
    """Like ``StepLog``, but partitioned first by the date column ``day``, so reads list only the requested dates."""

    def __init__(self, warehouse: Warehouse, name: str, ddl: str, day: str):
        self.spark, self.day = warehouse.spark, day
        self.schema = Table(name, ddl).schema
        self.location = warehouse.claim(name)

    def write(self, step: int, df: DataFrame) -> list[date]:
        """Write one step and return the distinct dates it contains."""
        with Workspace(self.spark) as workspace:
            staged_df = workspace.store(conform_to_schema(df, self.schema)).withColumn(
                "step", F.lit(step)
            )
            writer = staged_df.hint("rebalance", self.day).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.location, "overwrite", [self.day, "step"])
            return [day for (day,) in staged_df.select(self.day).distinct().collect()]

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days``, including the ``step`` column. The partitions must exist."""
        paths = [storage.join(self.location, f"{self.day}={day}") for day in days]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
