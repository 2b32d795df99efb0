"""Projections and filters."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import column
from tallyhouse.functions.numeric import nan_to_null, relative_change


def keep_columns(df: DataFrame, col_names: Collection[str]) -> DataFrame:
    """Select the listed columns, preserving the DataFrame's column order. Unknown names are ignored."""
    return df.select(*[column(name) for name in df.columns if name in col_names])


def move_key_first(df: DataFrame, key: str) -> DataFrame:
    """Move the key column to the front. Uniqueness is checked separately by the key audit."""
    return df.select(column(key), *[column(name) for name in df.columns if name != key])


def drop_zero(df: DataFrame, measure: str) -> DataFrame:
    """Drop rows where the measure is 0, keeping those where it is missing."""
    return df.where(~column(measure).eqNullSafe(0))


def has_value(measure: Column | str, keep_zero: bool = False) -> Column:
    """Check that a measure is neither null nor NaN and, unless ``keep_zero`` is set, is non-zero."""
    value = nan_to_null(measure)
    return value.isNotNull() if keep_zero else value != 0


def drop_missing(df: DataFrame, measure: str, keep_zero: bool = False) -> DataFrame:
    """Drop rows where the measure is null, NaN or, unless ``keep_zero`` is set, 0."""
    return df.where(has_value(measure, keep_zero))


def with_relative_change(
    df: DataFrame, value: str, base: str, output_col: str
) -> DataFrame:
    """Add ``(value - base) / base`` as the first column."""
    return df.select(relative_change(value, base).alias(output_col), "*")


def minmax_scale(
    df: DataFrame, measure: str, target_max: float = 100, over: DataFrame | None = None
) -> DataFrame:
    """Min-max scale a column to the range 0 to ``target_max``. A constant column becomes null.

    If given, ``over`` supplies the minimum and maximum. Use it when a cheaper DataFrame has the same values.
    """
    value = nan_to_null(measure)
    min_max = F.struct(F.min(value).alias("low"), F.max(value).alias("high"))
    low = F.col("_extremes.low")
    high = F.col("_extremes.high")
    return (
        df.withColumn("_extremes", (df if over is None else over).agg(min_max).scalar())
        .withColumn(
            measure, nan_to_null(F.try_divide(value - low, high - low) * target_max)
        )
        .drop("_extremes")
    )


def explode_delimited(df: DataFrame, col_name: str, separator: str = ",") -> DataFrame:
    """Explode a delimited string into one row per token. Tokens are untrimmed and may be empty; null rows are kept."""
    pattern = "".join(rf"\x{{{ord(character):x}}}" for character in separator)
    return df.withColumn(col_name, F.explode_outer(F.split(column(col_name), pattern)))


def with_computed_once(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections reuse the result.

    With a plain ``withColumn``, Catalyst inlines the expression into every filter that it pushes down.
    """
    return df.withColumn(output_col, F.explode(F.array(value)))


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Cast a DataFrame to ``schema``, filling missing columns with their default or null. Existing nulls are preserved.

    Raises ``ValueError`` for a column that isn't in the schema, since dropping it would lose data.
    """
    input_cols, defaults = df.columns, defaults or {}
    undeclared = [name for name in input_cols if name not in schema.names]
    if undeclared:
        raise ValueError(f"Columns not in the declared schema: {', '.join(undeclared)}")
    values = {
        name: column(name) if name in input_cols else F.lit(defaults.get(name))
        for name in schema.names
    }
    return df.select(
        *[values[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )
