"""Incremental aggregates that handle late rows, duplicates and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import tables
from tillhouse.analytics.measures import HEADER_AMOUNTS
from tillhouse.functions.amounts import decimals_to_double, sum_columns
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.operators.schema import conform_to_schema, union_by_name
from tillhouse.scratch import Workspace
from tillhouse.sinks.ledger import HeaderLedger, get_latest_versions
from tillhouse.sinks.steps import DayLog
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.feed_layouts import HEADERS, RECEIPT_KEY, TILL_ACTIONS
from tillhouse.sources.feeds import open_feeds
from tillhouse.streaming.distinct import deduplicate_stream
from tillhouse.streaming.runner import for_each_batch

_BRANCH_DAY = ("st_branch_id", "st_transaction_date")


class RunningTotals:
    """Maintain a table of sums grouped by ``keys``.

    The first non-key column must be a row count; groups with no rows are omitted.

    The table is partitioned by a date key. Each batch stores its deltas by date as exact decimals, then
    recomputes the affected partitions from all their deltas. A replayed batch overwrites its own deltas,
    so updates are idempotent.
    """

    def __init__(self, warehouse: Warehouse, table: Table, keys: Sequence[str]):
        self.warehouse = warehouse
        self.table = table
        self.keys = list(keys)
        self.measures = [name for name in table.columns if name not in keys]
        decimal_ddl = table.ddl.replace(" double", " decimal(38, 10)")
        self.changes = DayLog(
            warehouse, f"state/{table.name}/changes", decimal_ddl, *table.partition_by
        )

    def add(self, batch_id: int, deltas_df: DataFrame) -> None:
        if affected_dates := self.changes.write(
            batch_id,
            conform_to_schema(
                self._summed(deltas_df), self.changes.schema, allow_casts=True
            ),
        ):
            totals_df = self._summed(self.changes.read(affected_dates)).filter(
                F.col(self.measures[0]) > 0
            )
            self.warehouse.replace_partitions(
                self.table, decimals_to_double(totals_df), covering=affected_dates
            )

    def _summed(self, deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(self.keys).agg(*sum_columns(*self.measures))


def update_daily_branch_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each branch's daily totals from new receipt headers.

    Duplicates are ignored. A correction retracts the version it supersedes, even if that version had a
    different date or branch.
    """
    warehouse = Warehouse(spark, output)
    table = tables.DAILY_BRANCH_TOTALS
    ledger = HeaderLedger(warehouse, table)
    totals = RunningTotals(warehouse, table, _BRANCH_DAY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_batch_ids = ledger.steps_before(batch_id)
        accepted_df = ledger.merge(batch_id, batch_df, previous_batch_ids)
        new_df = accepted_df.filter(F.col("first_step") == batch_id)
        resent_df = accepted_df.filter(F.col("first_step") < batch_id)
        with Workspace(spark) as workspace:
            totals.add(
                batch_id,
                union_by_name(
                    [
                        _signed_amounts(new_df, 1),
                        *_build_corrections(
                            ledger, resent_df, previous_batch_ids, workspace
                        ),
                    ]
                ),
            )

    for_each_batch(
        warehouse,
        table,
        open_feeds(spark, source, streaming=True).raw(HEADERS),
        process_batch,
    )
    return warehouse.read(table)


def update_till_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update till action counts by type, using one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, output)
    table = tables.TILL_ACTIVITY
    totals = RunningTotals(
        warehouse, table, ["day", "window_start", "window_end", "type_trans"]
    )
    actions_df = open_feeds(spark, source, streaming=True).valid(
        TILL_ACTIONS, RECEIPT_KEY, "type_trans", "datetime_trans"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.select(
            F.window("datetime_trans", "60 minutes", "15 minutes"), "type_trans"
        )
        window_exprs = [
            "date(window.start) AS day",
            "window.start AS window_start",
            "window.end AS window_end",
        ]
        totals.add(
            batch_id,
            windowed_df.selectExpr(*window_exprs, "type_trans", "1L AS actions"),
        )

    new_actions_df = deduplicate_stream(
        actions_df.filter(is_non_empty(RECEIPT_KEY) & is_non_empty("type_trans"))
    )
    for_each_batch(warehouse, table, new_actions_df, process_batch)
    return warehouse.read(table).drop("day")


def _build_corrections(
    ledger: HeaderLedger,
    resent_df: DataFrame,
    previous_batch_ids: Sequence[int],
    workspace: Workspace,
) -> list[DataFrame]:
    """Build deltas that retract the previously counted versions of re-sent receipts and add the latest ones."""
    if (min_batch_id := resent_df.agg(F.min("first_step")).first()[0]) is None:
        return []
    candidates_df = KeyFilter(resent_df, [RECEIPT_KEY], workspace).passing(
        ledger.read(
            [batch_id for batch_id in previous_batch_ids if batch_id >= min_batch_id]
        )
    )
    history_df = workspace.store(
        candidates_df.join(resent_df, RECEIPT_KEY, "left_semi")
    )
    previous_df = get_latest_versions(history_df)
    latest_df = get_latest_versions(history_df.unionByName(resent_df))
    return [_signed_amounts(previous_df, -1), _signed_amounts(latest_df, 1)]


def _signed_amounts(raw_headers_df: DataFrame, sign: int) -> DataFrame:
    """Convert each header to a delta for its daily branch totals. A negative ``sign`` produces a retraction."""
    headers_df = HEADERS.typed(
        raw_headers_df, _BRANCH_DAY, exact=list(HEADER_AMOUNTS.values())
    )
    amount_exprs = [
        f"{sign} * {field} AS {name}" for name, field in HEADER_AMOUNTS.items()
    ]
    return headers_df.selectExpr(*_BRANCH_DAY, f"{sign}L AS receipts", *amount_exprs)
