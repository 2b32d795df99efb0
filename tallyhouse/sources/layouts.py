"""Parquet table layouts that let downstream jobs prune partitions or avoid shuffles."""

from __future__ import annotations

from collections.abc import Collection
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import column
from tallyhouse.sources.files import Folder

RANGE_COLUMN = "id_range"


class IdRangeLayout(NamedTuple):
    """Range partitioning on an integer ``column``, with one partition per ``width`` consecutive values.

    The cost of reading or deleting an ID depends on the size of its partition, not of the table. Choose ``width`` so
    that each partition holds a few hundred megabytes.
    """

    column: str
    width: int

    def number(self) -> Column:
        """Return each row's range partition number. Null and negative IDs map to partition 0."""
        return F.call_function(
            "div", F.greatest(column(self.column), F.lit(0)), F.lit(self.width)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write range partitions to a new folder.

        Spark splits large partitions across tasks, and rows are sorted by ID to enable Parquet page skipping.
        """
        rebalanced_df = df.withColumn(RANGE_COLUMN, self.number()).hint(
            "rebalance", RANGE_COLUMN
        )
        rebalanced_df.sortWithinPartitions(
            RANGE_COLUMN, column(self.column)
        ).write.parquet(path, partitionBy=RANGE_COLUMN)


class BucketLayout(NamedTuple):
    """Hash bucketing on ``column`` into ``n_buckets`` buckets, with one sorted file per bucket.

    Tables with the same bucketing can be joined and grouped on that column without a shuffle. All rows for a key go to
    one bucket, so store heavily skewed keys in a separate table.
    """

    column: str
    n_buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a bucketed table to a new folder, using one task per bucket."""
        uri = Folder(df.sparkSession, path).uri()
        writer = df.repartition(self.n_buckets, column(self.column)).write.bucketBy(
            self.n_buckets, self.column
        )
        writer.sortBy(self.column).saveAsTable(
            _bucketed_table_name(uri), format="parquet", path=uri
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Register and read the folder as an external table, since Spark gets bucket metadata only from the catalog."""
        uri = Folder(spark, path).uri()
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {_bucketed_table_name(uri)} ({schema.toDDL()}) USING parquet
                CLUSTERED BY (`{self.column}`) SORTED BY (`{self.column}`) INTO {self.n_buckets} BUCKETS
                LOCATION :uri""",
            args={"uri": uri},
        )
        return spark.table(_bucketed_table_name(uri))


def list_range_partitions(spark: SparkSession, path: str) -> list[int]:
    """Return the partition numbers in a folder written by ``IdRangeLayout``, without listing their data files."""
    return sorted(
        int(name.partition("=")[2])
        for name in Folder(spark, path).names()
        if name.startswith(RANGE_COLUMN)
    )


def read_range_partitions(
    spark: SparkSession,
    root: str,
    paths: list[str],
    schema: StructType,
    ranges: Collection[int] | None,
) -> DataFrame:
    """Read ``<root>/part=.../id_range=...`` folders as one table, pruned to the bounds of ``ranges`` if given."""
    partitioned_schema = (
        StructType([*schema]).add("part", "string").add(RANGE_COLUMN, "long")
    )
    df = spark.read.schema(partitioned_schema).option("basePath", root).parquet(*paths)
    return (
        df
        if ranges is None
        else df.where(F.col(RANGE_COLUMN).between(min(ranges), max(ranges)))
    ).drop("part", RANGE_COLUMN)


def _bucketed_table_name(uri: str) -> str:
    return f"tallyhouse_buckets_{sha256(uri.encode()).hexdigest()[:32]}"
