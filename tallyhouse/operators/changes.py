"""Column-level diffs for a failed table comparison: which keys differ, in which columns, and how."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.digests import N_BUCKETS
from tallyhouse.operators.reconcile import differing_rows


def diff_values(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    n_buckets: int | None = N_BUCKETS,
) -> DataFrame:
    """Pair ``differing_rows`` by key, returning ``keys``, ``difference``, ``column_name``, ``actual`` and ``expected``.

    A key with one differing row on each side is ``changed`` and yields a row per differing column, with both values as
    strings. Any other key yields one row with a null column name: ``excess`` or ``missing`` if it has one differing
    row, or ``ambiguous`` if either side has several. Columns match by position. Equality is null-safe, including keys.

    The tables aren't joined. Digests eliminate matching data and an aggregation pairs the remaining rows, so a skewed
    key is reduced to one row per task.
    """
    if not keys or not set(keys) <= set(actual.columns):
        raise ValueError(
            f"The key must consist of some of these columns: {', '.join(actual.columns)}"
        )
    aliases = [f"_column{index}" for index in range(len(actual.columns))]
    key_aliases = [aliases[actual.columns.index(key)] for key in keys]
    is_excess = F.col("difference") == "excess"
    row = F.struct(*aliases)
    by_key = differing_rows(actual.toDF(*aliases), expected, n_buckets).groupBy(
        *key_aliases
    )
    paired = by_key.agg(
        F.min(F.when(is_excess, row)).alias("actual"),
        F.min(F.when(~is_excess, row)).alias("expected"),
        F.greatest(F.count_if(is_excess), F.count_if(~is_excess)).alias("n_rows"),
    )
    difference = (
        F.when(F.col("n_rows") > 1, "ambiguous")
        .when(F.col("expected").isNull(), "excess")
        .when(F.col("actual").isNull(), "missing")
        .otherwise("changed")
    )
    changes = F.when(
        difference == "changed",
        F.array_compact(F.array(*map(_column_diff, actual.columns, aliases))),
    )
    exploded = paired.select(*key_aliases, difference, F.inline_outer(changes))
    return exploded.toDF(*keys, "difference", "column_name", "actual", "expected")


def _column_diff(name: str, place: str) -> Column:
    """Return a struct of the column's name and its actual and expected values, or null if they are equal."""
    values = {side: F.col(side)[place] for side in ("actual", "expected")}
    strings = [value.cast("string").alias(side) for side, value in values.items()]
    return F.when(
        ~values["actual"].eqNullSafe(values["expected"]),
        F.struct(F.lit(name).alias("column_name"), *strings),
    )
