"""Reading and writing of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json(df: DataFrame, path: str) -> None:
    """Write one nested JSON document per row to a new folder. Null fields are written explicitly, not omitted."""
    df.write.json(path, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files with an explicit schema, failing on any record that doesn't match it."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
