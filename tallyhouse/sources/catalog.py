"""Catalog of named input tables and the views defined on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import TABLE_SCHEMAS, as_struct


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


class Catalog:
    """Registry of tables and views, accessed as ``catalog.people`` or ``catalog["people"]``.

    Each entry is either a DataFrame or a function that takes the catalog and returns one. Functions are called lazily
    on first access, so a job only requires the tables it reads.
    """

    def __init__(
        self, entries: Mapping[str, DataFrame | Callable[[Catalog], DataFrame]]
    ):
        self._entries = dict(entries)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Catalog:
        """Create a catalog of the Parquet input tables in ``data_dir``."""
        return cls(
            {
                name: lambda _, name=name: read_table(spark, data_dir, name)
                for name in TABLE_SCHEMAS
            }
        )

    def extended(
        self, entries: Mapping[str, DataFrame | Callable[[Catalog], DataFrame]]
    ) -> Catalog:
        """Return a new catalog with ``entries`` added, overriding existing entries of the same name."""
        return Catalog({**self._entries, **entries})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            entry = self._entries[name]
            self._opened[name] = entry if isinstance(entry, DataFrame) else entry(self)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._entries:
            raise AttributeError(f"The catalog has no table or view named {name!r}")
        return self[name]


def register_views(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Create or replace a temporary view for each DataFrame and return DataFrames that read from those views."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return {name: df.sparkSession.table(name) for name, df in views.items()}


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals in the query plan, so the optimizer knows its size."""
    fields = as_struct(schema).fields
    if not rows:
        return (
            spark.range(1)
            .select(
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in fields
                ]
            )
            .limit(0)
        )
    records = [
        F.struct(
            *[
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            ]
        )
        for row in rows
    ]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*records)))
