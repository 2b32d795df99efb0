"""Sorting and top-k selection, with or without ties.

Operators that keep ties read their input twice. Materialize it first if it is expensive to compute, or if its measure
is a floating-point sum, which can be non-deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.specs import parse_sort_spec, parse_top_spec
from tallyhouse.operators.aggregates import value_counts
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.numbering import with_row_number


def top_k_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Each task keeps its local top ``k``, avoiding a full sort."""
    top_rows = (
        df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def top_k_frequent_values(
    df: DataFrame, col_name: str, k: int, weight: str | None = None
) -> DataFrame:
    """Return the ``k`` most frequent non-null values with ``position`` and ``count``, breaking ties by value."""
    return top_k_rows(
        value_counts(df, col_name, weight), [F.desc("count"), col_name], k
    )


def top_k_with_ties(
    df: DataFrame, measure: str, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's rows whose descending rank (``place``) is at most ``k``. Ties are handled as in SQL ``RANK``.

    Ranks are computed from just ``k`` rows per group, with each task applying that limit locally, and then joined back
    by value. No task has to hold a whole group, even if most of its rows tie. Rows with a null measure are excluded.
    """
    non_null_df = df.where(F.col(measure).isNotNull())
    values = non_null_df.select(*keys, measure)
    sort_order = F.desc(measure)
    if keys:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(sort_order))
        top_values = values.withColumn("position", position).where(
            F.col("position") <= k
        )
    else:
        top_values = top_k_rows(values, [sort_order], k)
    ranks = top_values.groupBy(*keys, measure).agg(F.min("position").alias("place"))
    return join_null_safe(non_null_df, ranks, [*keys, measure])


def argmax_rows(
    df: DataFrame, keys: Sequence[str], measure: str, *aggregates: Column
) -> DataFrame:
    """Return all rows tied for the maximum measure in their group, or in the whole table if ``keys`` is empty.

    Any ``aggregates`` are computed per group and added to the returned rows.
    """
    if not keys and not aggregates:
        return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())
    group_maxima = (
        df.groupBy(*keys)
        .agg(F.max(measure).alias(measure), *aggregates)
        .where(F.col(measure).isNotNull())
    )
    return join_null_safe(df, group_maxima, [*keys, measure])


def sort_by_spec(
    df: DataFrame, spec: str | None, allowed_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Sort by a spec such as ``+a,-b,c`` and number the rows as ``position``. An invalid spec raises ``ValueError``."""
    return with_row_number(
        df, [*parse_sort_spec(spec, allowed_cols), tie_break], "position"
    ).orderBy("position")


def top_or_bottom_n(
    df: DataFrame, measure: str, spec: str | None, source_order: Sequence[str]
) -> DataFrame:
    """Return the top N rows for ``N`` or ``+N``, the bottom N for ``-N``, or all rows in source order without a spec.

    Ties are broken by source order in both directions. An invalid spec raises ``ValueError``.
    """
    signed_limit = parse_top_spec(spec)
    if signed_limit == 0:
        return df.orderBy(*source_order)
    direction = F.desc_nulls_last if signed_limit > 0 else F.asc_nulls_last
    return df.orderBy(direction(measure), *source_order).limit(abs(signed_limit))
