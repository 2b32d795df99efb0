"""Join operators with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.operators.lookups import join_many_to_many_salted
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key ahead of a join with a potentially skewed table.

    Adaptive query execution (AQE) splits a hot join key only if both sides come directly from a shuffle, but a plain
    aggregate is already partitioned by its key. Also grouping by the key's hash preserves the groups and allows the split.
    """
    grouped = df.groupBy(*keys, F.hash(*keys).alias("_hash"))
    return grouped.agg(F.count("*").alias("_rows"), *aggregates).drop("_hash", "_rows")


def skew_join_for_grouping(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys ahead of an aggregation on a superset of those keys.

    Spark would reuse the join's partitioning for the aggregation, and leave a hot key in one task to preserve it.
    Replacing each key with an equivalent expression hides the partitioning from the planner, so the key can be split.
    """
    return left.join(right, list(keys), how).withColumns(
        {key: F.greatest(key, key) for key in keys}
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def natural_join(
    left: DataFrame, right: DataFrame, null_safe: bool = False, tiled: bool = False
) -> DataFrame:
    """Inner join on all shared column names. The join keys appear once, as the first columns.

    Null keys match each other only with ``null_safe``. Set ``tiled`` to salt the join if both sides may have many rows
    per key. Raises ``ValueError`` if no column is shared, where SQL would fall back to a cross join.
    """
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The two tables share no column name to join on")
    if tiled:
        composite_key = F.struct(*map(column, join_keys))
        keyed_dfs = [
            df.withColumn("_key", composite_key).drop(*join_keys)
            for df in (left, right)
        ]
        keys_not_null = F.array_min(
            F.array(*[F.col("_key")[name].isNotNull() for name in join_keys])
        )
        joined = join_many_to_many_salted(
            *[df.where(keys_not_null | null_safe) for df in keyed_dfs], "_key"
        )
        joined = joined.select("*", "_key.*").drop("_key")
    else:
        joined = (
            join_null_safe(left, right, join_keys)
            if null_safe
            else left.join(right, join_keys)
        )
    return joined.select(
        *map(column, join_keys),
        *[column(name) for name in joined.columns if name not in join_keys],
    )


def lookup_first(
    df: DataFrame, requests: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Join each request to its first matching row in ``df`` by ``order_by``. Unmatched requests are dropped.

    Only the requested keys are aggregated. The first column of ``requests`` should uniquely identify each request.
    """
    values = F.struct(*[name for name in df.columns if name not in keys])
    matched = skew_join_for_grouping(
        df, aggregate_for_skew_join(requests, keys), keys, "left_semi"
    )
    first_rows = matched.groupBy(*keys).agg(F.min_by(values, order_by).alias("_row"))
    return join_skewed(
        requests, first_rows.select(*keys, "_row.*"), keys, row_id=requests.columns[0]
    )


def find_entities_with_all_items(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    item_col: str,
    items: Collection[object],
) -> DataFrame:
    """Return the distinct entities that have all ``items`` within a single period."""
    required_items = list(dict.fromkeys(items))
    item_sets = (
        df.where(F.col(item_col).isin(required_items))
        .groupBy(entity_col, period_col)
        .agg(F.collect_set(item_col).alias("_found"))
    )
    return (
        item_sets.where(F.size("_found") == len(required_items))
        .select(entity_col)
        .distinct()
    )


def relational_divide(
    df: DataFrame, divisor: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys that occur in ``df`` with every row of ``divisor`` (relational division).

    If ``divisor`` is empty, every key qualifies. Counting matches avoids a cross join between the keys and the
    divisor rows.
    """
    divisor = divisor.distinct()
    dividend = df.select(*keys, *divisor.columns).distinct()
    joined = join_null_safe(
        dividend, divisor.withColumn("_hit", F.lit(True)), divisor.columns, "left"
    )
    match_counts = joined.groupBy(*keys).agg(F.count("_hit").alias("_hits"))
    return match_counts.where(
        F.col("_hits") == divisor.agg(F.count("*")).scalar()
    ).select(*keys)


def self_join_within_group(
    df: DataFrame, keys: Sequence[str], member_col: str, tile: int = 256
) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, with the smaller ``member_col`` in ``a``.

    ``df`` must have one row per non-null group and member. It is read several times, so materialize it if it is
    expensive. Groups larger than ``tile`` are split into blocks of about that size, and each block pair gets its own
    join key. This distributes a large group across tasks while still producing every pair.
    """
    large_groups = materialize(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / tile).alias("_blocks"))
        .where("_blocks > 1")
    )
    members = F.collect_list(
        F.struct(*[name for name in df.columns if name not in keys])
    ).alias("_rows")
    small_groups = (
        skew_join_for_grouping(df, large_groups, keys, "left_anti")
        .groupBy(*keys)
        .agg(members)
        .where("size(_rows) > 1")
    )
    block_id = F.pmod(F.xxhash64(member_col), "_blocks").alias("_block")
    blocks = (
        skew_join_for_grouping(df, large_groups, keys)
        .groupBy(*keys, "_blocks", block_id)
        .agg(members)
    )
    join_keys = [*keys, "_block_a", "_block_b"]
    n_partitions = get_shuffle_partitions(df)

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        """Replicate one side's blocks. They are small but yield many pairs, so a fixed partition count prevents coalescing."""
        other_block_id = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias(
            f"_block_{other_side}"
        )
        replicated = blocks.select(
            *keys,
            F.col("_rows").alias(side),
            F.col("_block").alias(f"_block_{side}"),
            other_block_id,
        )
        return replicated.repartition(n_partitions, *join_keys)

    large_block_pairs = (
        replicate_blocks("a", "b")
        .join(replicate_blocks("b", "a"), join_keys)
        .select(*keys, "a", "b")
    )
    block_pairs = small_groups.select(
        *keys, F.col("_rows").alias("a"), F.col("_rows").alias("b")
    ).unionByName(large_block_pairs)
    pairs = block_pairs.withColumn("a", F.explode("a")).withColumn("b", F.explode("b"))
    return pairs.where(F.col("a")[member_col] < F.col("b")[member_col])
