"""Stored tables with one current row per key, updated by batch upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.lookups import filter_to_value_range
from tallyhouse.sources.store import Snapshot, TableKey, Transaction


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``order_by`` per key (lowest if ``keep_earliest``).

    An upsert writes only the batch, so its cost doesn't depend on the table size; rows are deduplicated on read. The
    result doesn't depend on when or how often a row arrives, so late-arriving and replayed batches are safe.
    """

    name: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    keep_earliest: bool = False

    def declare(self, transaction: Transaction, schema: StructType | str) -> None:
        """Create the table if it doesn't exist. The key definition is committed with it, so every reader applies it."""
        transaction.create(
            self.name,
            schema,
            key=TableKey(self.keys, self.order_by, self.keep_earliest),
        )

    def upsert(self, transaction: Transaction, batch_df: DataFrame) -> DataFrame:
        """Upsert a batch into the table and return the rows written, one per key."""
        self.declare(transaction, batch_df.schema)
        written_df = transaction.append(self.name, batch_df)
        transaction.compact(self.name)
        return written_df

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        return snapshot.read(self.name, only)


def append_new_rows(
    transaction: Transaction, name: str, batch_df: DataFrame, clustered_by: str
) -> DataFrame:
    """Deduplicate a batch, append the rows that aren't already in the table, and return those rows."""
    transaction.create(name, batch_df.schema)
    existing_df = filter_to_value_range(transaction.read(name), batch_df, clustered_by)
    new_df = transaction.append(
        name,
        join_null_safe(batch_df.distinct(), existing_df, batch_df.columns, "left_anti"),
    )
    transaction.compact(name)
    return new_df
