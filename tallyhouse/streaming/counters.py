"""Incremental updates to streaming result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Transaction


def upsert_versioned(change: Transaction, table: KeyedTable, df: DataFrame) -> None:
    """Upsert rows with ``as_of`` set to the store's version, so that they supersede those of earlier batches."""
    table.upsert(change, df.withColumn("as_of", F.lit(change.version).cast("bigint")))


def add_counts(change: Transaction, table: KeyedTable, increments: DataFrame) -> None:
    """Add a batch's counts, one row per key, to the stored totals. Only the affected keys are read and written."""
    if table.name in change:
        increments = materialize(increments)
        combined = (
            table.read(change, only=increments).drop("as_of").unionByName(increments)
        )
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in table.keys
        ]
        increments = combined.groupBy(*table.keys).agg(*sums)
    upsert_versioned(change, table, increments)
