"""Tables with declared schemas, stored as Parquet or JSON Lines under one output location."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.text import quoted
from tillhouse.operators.schema import conform_to_schema, empty_dataframe
from tillhouse.scratch import create_scratch_folder

_EXPORT_OPTIONS = {
    # The default format would truncate timestamps to milliseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Every line repeats the column names, so even the fastest level gives over 10x compression.
    "zlib.compress.level": "BEST_SPEED",
}
EXPORT_COMPRESSION_SETTING = "spark.tillhouse.exportCompression"

# Partition keys that are not in the table schema: the run that appended the rows, and a constant key for
# otherwise unpartitioned tables.
_RUN, _EDITION = "run", "edition"


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, DDL schema and partition columns.

    A ``sparse`` table receives a few rows from each of many tasks, so it is rebalanced to avoid small files. An
    ``appended`` table is also partitioned by run, so that a retry can overwrite its previous attempt.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    sparse: bool = False
    appended: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def levels(self) -> list[str]:
        """The partition keys in directory order, outermost first."""
        return [*([_RUN] if self.appended else []), *(self.partition_by or [_EDITION])]


class UnmanagedFolderError(Exception):
    """Raised when a table's directory already exists but was not created by this library."""


class Warehouse:
    """Manages tables under ``location``, by default a scratch directory that is removed on application exit.

    Every write validates the rows against the table's declared schema, creates the table if needed, and
    returns the updated table. Writes use dynamic partition overwrite: Spark stages the output and replaces
    partitions only after every task has succeeded, so a failed write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or create_scratch_folder(spark)

    def path(self, *parts: str) -> str:
        return storage.join(self.location, *parts)

    def claim(self, *parts: str) -> str:
        """Mark a directory as managed and return its path. Raise an error if it exists and is unmanaged."""
        path = self.path(*parts)
        marker = self.path("_claimed", ".".join(parts).replace("/", "."))
        if not storage.exists(self.spark, marker):
            if storage.exists(self.spark, path):
                raise UnmanagedFolderError(
                    f"{path} was not created by tillhouse; choose another output location"
                )
            storage.touch(self.spark, marker)
        return path

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return self._read(table, self.path(table.name))

    def has_rows(self, *parts: str) -> bool:
        """Return whether rows were ever written to the table or export at this path."""
        return storage.matches_any(self.spark, self.path(*parts, "*=*"))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        self._overwrite(table, rows, self.claim(table.name), ["*"])
        return self.read(table)

    def append(self, table: Table, rows: DataFrame, run_id: object) -> DataFrame:
        """Append ``rows``, replacing any earlier output of ``run_id``, and read back only that run's rows."""
        run_path = storage.join(self.claim(table.name), f"{_RUN}={run_id}")
        self._overwrite(table, rows, run_path, ["*"])
        return self._read(table, run_path)

    def replace_partitions(
        self, table: Table, rows: DataFrame, covering: Sequence[object] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows``.

        Other partitions are truncated if listed in ``covering`` and are otherwise left unchanged.
        """
        self._overwrite(table, rows, self.claim(table.name), covering)
        return self.read(table)

    def export(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table's JSON Lines export, omitting null fields."""
        options = {
            **_EXPORT_OPTIONS,
            "compression": self.spark.conf.get(EXPORT_COMPRESSION_SETTING, "gzip"),
        }
        self._overwrite(
            table, rows, self.claim("exports", table.name), ["*"], "json", **options
        )
        return self.read_export(table)

    def read_export(self, table: Table) -> DataFrame:
        """Read the table's JSON Lines export, failing on malformed records."""
        records = self.spark.read.json(
            self.path("exports", table.name), table.schema, mode="FAILFAST"
        )
        return records.selectExpr(*map(quoted, table.columns))

    def _read(self, table: Table, path: str) -> DataFrame:
        if not storage.exists(self.spark, path):
            return empty_dataframe(self.spark, table.schema)
        return (
            self.spark.read.schema(table.schema)
            .parquet(path)
            .selectExpr(*map(quoted, table.columns))
        )

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        path: str,
        covering: Sequence[object],
        fmt: str = "parquet",
        **options,
    ) -> None:
        rows = conform_to_schema(rows, table.schema)
        if table.sparse:
            rows = rows.hint("rebalance", *table.partition_by)
        if not table.partition_by:
            rows = rows.withColumn(_EDITION, F.lit("current"))
        top_key, *subkeys = partition_keys = table.partition_by or [_EDITION]

        patterns = [
            storage.join(path, f"{top_key}={value}", *(f"{key}=*" for key in subkeys))
            for value in covering
        ]
        old_files = {
            match: self._files(match)
            for pattern in patterns
            for match in storage.glob(self.spark, pattern)
        }
        rows.write.options(partitionOverwriteMode="dynamic", **options).save(
            path, fmt, "overwrite", partition_keys
        )
        for partition_path, files in old_files.items():
            if files == self._files(partition_path):
                empty_df = empty_dataframe(self.spark, table.schema).drop(
                    *partition_keys
                )
                empty_df.write.options(**options).save(partition_path, fmt, "overwrite")

    def _files(self, path: str) -> list[str]:
        return storage.glob(self.spark, storage.join(path, "part-*"))
