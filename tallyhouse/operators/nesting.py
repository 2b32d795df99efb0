"""Serialize rows to JSON and flatten nested values back into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_json(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Build one JSON array of objects per key, sorted by ``fields`` with nulls first. Null fields are included.

    All rows for a key are collected into a single value, so group sizes must be bounded.
    """
    records = F.sort_array(F.collect_list(F.struct(*fields)))
    return df.groupBy(*keys).agg(
        F.to_json(records, {"ignoreNullFields": "false"}).alias(output_col)
    )


def with_parsed_json_array(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse a JSON array into a new array-of-structs column. Fails on JSON that doesn't match ``schema``."""
    return df.withColumn(
        output_col,
        F.from_json(json_col, f"array<struct<{schema}>>", {"mode": "FAILFAST"}),
    )


def unnest_json(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Explode a JSON array into rows, replacing ``json_col`` with the fields of ``schema``. Inverse of ``nest_json``."""
    other_cols = [name for name in df.columns if name != json_col]
    return with_parsed_json_array(df, json_col, schema, "_records").select(
        *other_cols, F.inline("_records")
    )


def explode_struct_array(
    df: DataFrame,
    array_col: str,
    fields: Sequence[str],
    parent_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode an array of structs into one row per element, keeping ``parent_cols`` from the parent row.

    Only the listed fields are read from a Parquet source; exploding the array directly would read all of them.
    """
    return df.select(
        *parent_cols,
        F.inline(
            F.arrays_zip(*[F.col(array_col)[field].alias(field) for field in fields])
        ),
    )
