"""Ledger of receipt headers, holding every version that was not already superseded on arrival.

Plain Parquet does not support row updates. Appending to a ledger makes each merge atomic and limits the write
to the size of its input. The serving tables can always be rebuilt from the ledger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.duplicates import max_row_per_key
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.scratch import Workspace
from tillhouse.sinks.steps import StepLog
from tillhouse.sinks.warehouse import Table, Warehouse
from tillhouse.sources.feed_layouts import HEADERS, RECEIPT_KEY
from tillhouse.sources.feeds import get_current_versions

# Ordering columns used to rank the versions of a receipt.
_VERSION_ORDER = (
    "received_at",
    *(name for name in HEADERS.fields if name != RECEIPT_KEY),
)


class HeaderLedger(StepLog):
    """Log of raw headers with their ``received_at`` timestamp and the ``first_step`` that stored each receipt."""

    def __init__(self, warehouse: Warehouse, serving_table: Table):
        fields_ddl = ", ".join(f"{name} string" for name in HEADERS.fields)
        ddl = f"{fields_ddl}, received_at timestamp_ntz, first_step bigint"
        super().__init__(warehouse, Table(f"state/{serving_table.name}/ledger", ddl))

    def merge(
        self, step: int, raw_headers: DataFrame, previous_steps: Sequence[int]
    ) -> DataFrame:
        """Write each receipt's latest incoming header to ``step`` and return the written rows.

        A header is skipped if ``previous_steps`` contain a later version; on a tie, both are kept. Only three
        columns of the ledger are read, and only entries for the incoming receipts are shuffled.
        """
        incoming = get_current_versions(raw_headers, HEADERS, list(HEADERS.fields))
        with Workspace(self.spark) as workspace:
            stored = (
                KeyFilter(raw_headers, [RECEIPT_KEY], workspace)
                .passing(self.read(previous_steps))
                .groupBy(RECEIPT_KEY)
            )
            stored = stored.agg(
                F.max("received_at").alias("stored_at"),
                F.min("first_step").alias("first_step"),
            )
            accepted = incoming.join(stored, RECEIPT_KEY, "left").filter(
                "stored_at IS NULL OR received_at >= stored_at"
            )
            return self.write(
                step, accepted.drop("stored_at").fillna({"first_step": step})
            )


def get_latest_versions(ledger_df: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each receipt, breaking ties by the header fields."""
    return max_row_per_key(ledger_df, [RECEIPT_KEY, "first_step"], _VERSION_ORDER)
