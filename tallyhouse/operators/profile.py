"""Data profiling operators that return one row per column or per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
)

from tallyhouse.functions.names import column
from tallyhouse.functions.numeric import nan_to_null
from tallyhouse.operators.aggregates import aggregate_rows, total
from tallyhouse.operators.joins import union_all


def summarize(
    df: DataFrame, col_names: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute row count, value count, min, max and mean of numeric columns in one pass, skipping null and NaN values.

    ``weight`` optionally names a column of frequency weights.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def build_summary_exprs(col_name: str) -> dict[str, Column | str]:
        value = nan_to_null(column(col_name).cast("double"))
        n_values = total(F.when(value.isNotNull(), row_weight))
        return {
            "column_name": col_name,
            "n_rows": total(row_weight),
            "n_values": n_values,
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": nan_to_null(
                F.try_divide(F.sum(value * row_weight), n_values)
            ),
        }

    return aggregate_rows(df, map(build_summary_exprs, col_names))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type category (integer, float or text), row count and non-missing value count."""
    descriptions = [
        {
            "position": position,
            "column_name": field.name,
            "kind": _classify_data_type(field.dataType),
            "n_rows": F.count("*"),
            "n_values": F.count(
                nan_to_null(field.name)
                if _classify_data_type(field.dataType) == "float"
                else column(field.name)
            ),
        }
        for position, field in enumerate(df.schema, start=1)
    ]
    return aggregate_rows(df, descriptions)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once."""
    return union_all(
        _compute_column_counts(table_name, df) for table_name, df in tables.items()
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's column, row and distinct row counts, treating nulls as equal."""
    return union_all(
        df.groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(len(df.columns)).alias("n_columns"),
            total("_copies").alias("n_rows"),
            F.count("*").alias("n_distinct"),
        )
        for table_name, df in tables.items()
    )


def _compute_column_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Profile all columns in one aggregate with a grouping key per data type, where ``count_distinct`` uses one per column.

    Integers that differ only in their lowest six bits also share a group, and are tracked in a 64-bit bitmap.
    """
    key_types = [
        LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        for field in df.schema
    ]
    keys_by_type = {
        dtype: f"key{n}" for n, dtype in enumerate(dict.fromkeys(key_types))
    }

    def encode_column(index: int, field: StructField) -> Column:
        value = column(field.name)
        bit = F.when(value.isNotNull(), 1).cast("bigint")
        if isinstance(field.dataType, IntegralType):
            bit = F.call_function("shiftleft", bit, value.bitwiseAND(63).cast("int"))
            value = F.shiftright(value.cast("bigint"), 6)
        key_cols = [
            (value if dtype == key_types[index] else F.lit(None).cast(dtype)).alias(key)
            for dtype, key in keys_by_type.items()
        ]
        return F.struct(F.lit(index).alias("place"), bit.alias("bit"), *key_cols)

    unpivoted = df.select(
        F.inline(
            F.array(
                *[encode_column(index, field) for index, field in enumerate(df.schema)]
            )
        )
    )
    bitmaps = unpivoted.groupBy("place", *keys_by_type.values()).agg(
        F.count("*").alias("n"), F.bit_or("bit").alias("bits")
    )
    column_counts = bitmaps.groupBy("place").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("bits").isNull(), F.col("n"))).alias("n_null"),
        F.sum(F.bit_count("bits")).alias("n_distinct"),
    )

    def build_count_exprs(index: int, col_name: str) -> dict[str, Column | str]:
        metrics = {
            metric: total(F.when(F.col("place") == index, F.col(metric)))
            for metric in column_counts.columns[1:]
        }
        return {"table_name": table_name, "column_name": col_name, **metrics}

    return aggregate_rows(
        column_counts,
        [build_count_exprs(index, name) for index, name in enumerate(df.columns)],
    )


def _classify_data_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"
