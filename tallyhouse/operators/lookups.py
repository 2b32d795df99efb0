"""Salted and broadcast joins for skewed keys.

Adaptive query execution (AQE) detects skew from compressed input size, so it misses large numbers of identical rows
and small rows with high join fan-out. These joins salt their keys instead, and respect Spark's broadcast threshold.
Except for ``join_lookup_by_row_count``, they are lazy and read their inputs once. ``skew.join_skewed`` reads its inputs
twice, but splits each hot key as much as needed without replicating other keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.operators.sizing import (
    fits_broadcast,
    rows_fit_broadcast,
    get_shuffle_partitions,
)

N_SALTS = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Join to a much smaller ``lookup`` table. Supports inner, left, semi and anti joins.

    The lookup is broadcast if it is well below the broadcast threshold, and otherwise replicated once per salt.
    Each row's salt is derived from its partition ID. Unlike a hash, this spreads out identical rows, and unlike a
    random number, it is stable across task retries.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup, times=n_salts):
        return df.join(F.broadcast(lookup), keys, how)
    return _join_salted(df, lookup, keys, how, n_salts)


def join_lookup_by_row_count(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Like ``join_lookup``, for IDs from a stored table. Runs a count job to decide whether to broadcast them.

    Spark estimates size from the compressed files, which can understate the in-memory size of millions of IDs by 100x.
    If the lookup is too large, the merge hint stops Spark from auto-broadcasting it based on that estimate.
    """
    if rows_fit_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return _join_salted(df, lookup.hint("merge"), [key], how, n_salts)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row using a salted join instead of a window. Rows with a null key are dropped.

    A bitmask tracks which of the 16 salts each group uses, so its aggregates are replicated only for those salts.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id), F.lit(16)))
    aggregated = salted.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1, _salt)) AS _used"), *aggregates
    )
    used_salts = F.array_remove(
        F.array(
            *[
                F.when(F.bit_get("_used", F.lit(n)) == 1, n).otherwise(-1)
                for n in range(16)
            ]
        ),
        -1,
    )
    return salted.join(
        aggregated.withColumn("_salt", F.explode(used_salts)), [*keys, "_salt"]
    ).drop("_salt", "_used")


def join_many_to_many_salted(
    left: DataFrame, right: DataFrame, key: str, pairs_per_salt: int = 100_000
) -> DataFrame:
    """Inner join on a many-to-many key, scaling each key's salt count to its number of output rows."""
    key_counts = (
        left.groupBy(key)
        .agg(F.count("*").alias("_left"))
        .join(right.groupBy(key).count(), key)
    )
    n_partitions = get_shuffle_partitions(left)
    n_salts = F.least(
        F.ceil(F.col("_left") / pairs_per_salt * F.col("count")),
        "_left",
        F.lit(4 * n_partitions),
    )
    hot_keys = key_counts.select(key, n_salts.alias("_tiles")).where("_tiles > 1")

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_lookup(df, hot_keys, key, "left").fillna(1, "_tiles")
        return (
            with_salt_counts.withColumn("_tile", salt)
            .drop("_tiles")
            .repartition(n_partitions, key, "_tile")
        )

    row_salt = F.pmod(
        F.xxhash64(*map(column, left.columns), F.spark_partition_id()), "_tiles"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    return (
        salt_and_repartition(left, row_salt)
        .join(salt_and_repartition(right, all_salts), [key, "_tile"])
        .drop("_tile")
    )


def filter_to_value_range(
    df: DataFrame, reference: DataFrame, col_name: str
) -> DataFrame:
    """Keep rows where ``col_name`` lies between its minimum and maximum in ``reference``.

    If the column correlates with ingestion order, as dates and sequential IDs do, most Parquet files are skipped and
    join cost scales with the range rather than the table. The bounds are collected first because only literals are
    pushed down, and as strings to avoid Python time zone conversion. Spark can't skip files on ``timestamp_ntz``.
    """
    bounds = reference.agg(
        F.min(col_name).cast("string"), F.max(col_name).cast("string")
    ).first()
    return df.where(
        F.col(col_name).between(
            *[
                F.lit(bound).cast(reference.schema[col_name].dataType)
                for bound in bounds
            ]
        )
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, n_salts: int
) -> DataFrame:
    salted = df.withColumn("_salt", _salt(keys, F.spark_partition_id(), n_salts))
    return salted.join(
        _replicate_per_salt(lookup, n_salts), [*keys, "_salt"], how
    ).drop("_salt")


def _salt(keys: Sequence[str], seed: Column, n_salts: int) -> Column:
    """Derive a salt from ``seed``. Null keys never match, so their salt is unbounded and they can go to any partition."""
    has_null = F.array_max(F.array(*[column(key).isNull() for key in keys]))
    return F.when(has_null, seed).otherwise(F.pmod(seed, F.lit(n_salts)))


def _replicate_per_salt(lookup: DataFrame, n_salts: int) -> DataFrame:
    """Replicate each row once per salt. Spark's size estimate includes rows added by ``unpivot``, but not by ``explode``."""
    salts = [F.lit(salt).alias(f"_salt{salt}") for salt in range(n_salts)]
    return lookup.unpivot(
        list(map(column, lookup.columns)), salts, "_copy", "_salt"
    ).drop("_copy")
