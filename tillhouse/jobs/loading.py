"""Common load steps: quarantine rejected records and write the valid ones."""

import dataclasses
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.scratch import Workspace
from tillhouse.session import bounded_tasks, run_concurrently
from tillhouse.sinks.progress import Progress
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.feed_layouts import EXTRACT_DATE_COLUMN, Feed
from tillhouse.sources.feeds import Feeds, open_feeds
from tillhouse.tables import get_rejected_rows_table

STRICT_SETTING = "spark.tillhouse.strict"

Plan = Callable[[Feeds], DataFrame]
Write = Callable[[], DataFrame]


class InvalidInputError(Exception):
    """Raised in strict mode when a record cannot be parsed into its schema."""


class PartialOverwriteError(Exception):
    """Raised when a load would overwrite an entire table with a subset of the extracts."""


def is_strict(spark: SparkSession) -> bool:
    return spark.conf.get(STRICT_SETTING, "false").lower() == "true"


def fail_if_strict(rejected: DataFrame) -> None:
    """Raise on rejected records in strict mode. Only the field is reported, as records may contain customer data."""
    if (
        is_strict(rejected.sparkSession)
        and (sample_row := rejected.first()) is not None
    ):
        reason = (
            f"a bad {sample_row.bad_column}"
            if sample_row.bad_column
            else "missing fields"
        )
        raise InvalidInputError(
            f"the input has invalid records, such as one with {reason}; see the quarantine"
        )


def write_with_quarantine(
    spark: SparkSession, write_table: Write, write_quarantine: Write
) -> DataFrame:
    """Run both writes concurrently and return the result of ``write_table``.

    In strict mode the quarantine is written first, and any rejected record fails the load before the table changes.
    """
    if is_strict(spark):
        fail_if_strict(write_quarantine())
        return write_table()
    return run_concurrently(spark, write_table, write_quarantine)[0]


def replace_periods(
    warehouse: Warehouse, table: Table, df: DataFrame, periods: Sequence[date]
) -> DataFrame:
    """Overwrite the partitions for ``periods`` with ``df`` and return the stored rows.

    Master data rows have a null period and are always included in the result.
    """
    period_col = F.col(table.partition_by[0])
    stored_df = warehouse.replace_partitions(table, df, covering=periods)
    return stored_df.filter(period_col.isin(list(periods)) | period_col.isNull())


class FeedLoad:
    """A single job run that reads ``required_feeds`` and writes to ``warehouse``.

    The quarantine uses the same write mode as its table: overwrite, append or partition overwrite. Jobs with
    several loads validate the feeds once and pass all their invalid rows as ``rejected``.
    """

    def __init__(
        self,
        feeds: Feeds,
        warehouse: Warehouse,
        required_feeds: Sequence[Feed],
        rejected: DataFrame | None = None,
    ):
        self.spark = feeds.spark
        self.feeds = feeds
        self.warehouse = warehouse
        self.reads = required_feeds
        self._all_rejected = rejected

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: str,
        output: str | None,
        required_feeds: Sequence[Feed],
    ) -> Self:
        return cls(open_feeds(spark, source), Warehouse(spark, output), required_feeds)

    def replace(self, table: Table, plan: Plan) -> DataFrame:
        self.refuse_to_shrink(table.name)
        return self._write(
            lambda: self.warehouse.replace(table, plan(self.feeds)),
            lambda: self.warehouse.replace(
                get_rejected_rows_table(table), self.rejected()
            ),
        )

    def export(self, table: Table, plan: Plan) -> DataFrame:
        self.refuse_to_shrink(f"exports/{table.name}")
        return self._write(
            lambda: self.warehouse.export(table, plan(self.feeds)),
            lambda: self.warehouse.replace(
                get_rejected_rows_table(table), self.rejected()
            ),
        )

    def append(self, table: Table, plan: Plan, run_id: object) -> DataFrame:
        """Append to ``table`` and return the rows added under ``run_id``."""
        return self._write(
            lambda: self.warehouse.append(table, plan(self.feeds), run_id),
            lambda: self.warehouse.append(
                get_rejected_rows_table(table), self.rejected(), run_id
            ),
        )

    def replace_extracts(self, table: Table, plan: Plan) -> DataFrame:
        """Rebuild each selected extract's partition independently and return the rows of those extracts."""
        return self._write(
            lambda: replace_periods(
                self.warehouse,
                table,
                plan(self.feeds.per_extract()),
                self.feeds.extracts,
            ),
            lambda: self.quarantine_extracts(table),
        )

    def quarantine_extracts(self, table: Table) -> DataFrame:
        quarantine_table = dataclasses.replace(
            get_rejected_rows_table(table), partition_by=(EXTRACT_DATE_COLUMN,)
        )
        return replace_periods(
            self.warehouse, quarantine_table, self.rejected(), self.feeds.extracts
        )

    def rejected(self) -> DataFrame:
        if self._all_rejected is None:
            return self.feeds.rejected(*self.reads)
        return self._all_rejected.filter(
            F.col("feed").isin([feed.name for feed in self.reads])
        )

    def refuse_to_shrink(self, folder: str) -> None:
        """Raise if a full overwrite would delete data from extracts that were not selected."""
        is_partial = self.feeds.extracts is not None and any(
            feed.growing for feed in self.reads
        )
        if is_partial and self.warehouse.has_rows(folder):
            raise PartialOverwriteError(
                f"replacing {folder} by some extracts would erase the others; load by period, or to another output"
            )

    def _write(self, write_table: Write, write_quarantine: Write) -> DataFrame:
        """Write the table and its quarantine, validating the feeds only once."""
        with bounded_tasks(self.spark):
            if self._all_rejected is None:
                self.feeds = self.feeds.screened(Workspace(self.spark), *self.reads)
            return write_with_quarantine(self.spark, write_table, write_quarantine)


@dataclasses.dataclass(frozen=True)
class LoadSpec:
    """A table load definition: the ``plan`` that builds its rows and the feeds it ``reads``."""

    name: str
    table: Table
    plan: Plan
    reads: tuple[Feed, ...]

    def replace(
        self, spark: SparkSession, source: str, output: str | None
    ) -> DataFrame:
        return FeedLoad.open(spark, source, output, self.reads).replace(
            self.table, self.plan
        )

    def export(self, spark: SparkSession, source: str, output: str | None) -> DataFrame:
        return FeedLoad.open(spark, source, output, self.reads).export(
            self.table, self.plan
        )


def select_loads(
    loads: Iterable[LoadSpec], selected_names: Sequence[str]
) -> list[LoadSpec]:
    """Return the loads listed in ``selected_names``, or all loads if it is empty."""
    loads_by_name = {load.name: load for load in loads}
    if unknown_names := set(selected_names) - loads_by_name.keys():
        raise ValueError(
            f"unknown loads: {', '.join(sorted(unknown_names))}; choose from {', '.join(loads_by_name)}"
        )
    return [
        load
        for name, load in loads_by_name.items()
        if name in selected_names or not selected_names
    ]


def get_required_feeds(loads: Iterable[LoadSpec]) -> list[Feed]:
    return list(dict.fromkeys(feed for load in loads for feed in load.reads))


def get_extract_progress(
    warehouse: Warehouse,
    table: Table,
    inventory: Mapping[date, Mapping[str, int]],
    required_feeds: Sequence[Feed],
) -> Progress:
    """Return the progress tracker for ``table`` over the extracts that contain any of ``required_feeds``."""
    feed_names = sorted(feed.name for feed in required_feeds)
    signatures = {
        extract: " ".join(
            f"{name}:{feed_sizes[name]}" for name in feed_names if name in feed_sizes
        )
        for extract, feed_sizes in inventory.items()
    }
    return Progress(
        warehouse,
        table,
        "extracts",
        {extract: signature for extract, signature in signatures.items() if signature},
    )
