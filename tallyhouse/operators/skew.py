"""Skew-aware joins that salt each hot key in proportion to its share of the join cost.

A key's cost is its left row count times the total size of its right rows. A statistics pass finds the hot keys: those
that cost more than one *tile*, a fixed fraction of a task's target load. Each hot key is salted into a grid, with the
left side split across grid rows and the right side across grid columns, so that each matching pair is joined in
exactly one tile. All other keys are joined without salting or replication.

The statistics are part of the query plan, so building a join triggers no job. The threshold is relative, so it behaves
the same at any data volume. The statistics need an extra scan of the inputs: materialize any that is costly to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.functions.names import column
from tallyhouse.operators.sizing import fits_broadcast, get_shuffle_partitions

# Tiles are hash-partitioned. With this many per task, the largest partition is at worst about twice the average.
TILES_PER_TASK = 12


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    size: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to spread the output evenly across tasks.

    ``size`` is the cost of a ``right`` row per matching ``left`` row, such as the length of an array that will be
    exploded, or 1. Omit it if each key has at most one small right row; hot key detection then skips the right side.

    Left rows are salted by ``row_id`` and partition id, which are stable across task retries. The partition count is
    fixed, or Spark would coalesce partitions based on the size of the left side before the join. Join keys are cast
    to the left side's types, and null keys never match.
    """
    typed_keys = _cast_join_keys(keys, left)
    # A single join key of the same type on both sides avoids constant folding and casts, preserving the partitioning.
    field_types = [
        *(left.schema[key].dataType for key in keys),
        IntegerType(),
        IntegerType(),
    ]
    salted_key_type = StructType(
        [StructField(str(i), dtype) for i, dtype in enumerate(field_types)]
    ).toNullable()
    salted_key = (
        F.struct(*typed_keys, "_row", "_column").cast(salted_key_type).alias("_tile")
    )
    non_null_right = right.where(reduce(and_, [key.isNotNull() for key in typed_keys]))
    grids = F.broadcast(
        hot_keys(left, non_null_right, keys, size, split_answers=how == "inner")
    )

    def add_salt(
        df: DataFrame, salt_col: str, replica_col: str, hash_cols: Sequence[str]
    ) -> DataFrame:
        with_grid = df.join(grids, F.xxhash64(*typed_keys) == F.col("_hash"), "left")
        n_salts = F.col(f"_n{salt_col}s")
        n_replicas = F.coalesce(f"_n{replica_col}s", F.lit(1))
        salt = F.when(
            n_salts > 1,
            F.pmod(F.hash(*map(column, hash_cols), F.spark_partition_id()), n_salts),
        ).otherwise(0)
        replicated = with_grid.withColumn(salt_col, salt).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        return replicated.select(*map(column, df.columns), salted_key)

    salted_left = add_salt(left, "_row", "_column", [row_id]).repartition(
        get_shuffle_partitions(left), "_tile"
    )
    salted_right = add_salt(
        non_null_right, "_column", "_row", keys if size is None else right.columns
    ).drop(*keys)
    joined = salted_left.join(salted_right, "_tile", how).drop("_tile")
    return joined.select(
        *map(column, keys),
        *[column(name) for name in joined.columns if name not in keys],
    )


def join_large_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join a ``lookup`` that has one row per key and about as many rows as ``df``, too many to replicate in full.

    The lookup is broadcast if it fits Spark's threshold. Otherwise ``join_skewed`` replicates only its hot keys.
    Without a ``row_id``, the rows of a hot key are salted by partition id alone.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return join_skewed(df, lookup, [key], row_id or key, how)


def hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: Column | None,
    split_answers: bool = True,
) -> DataFrame:
    """Return the ``_hash`` and salt grid shape (``_n_rows``, ``_n_columns``) of each key costing more than one tile.

    The total cost is divided into ``TILES_PER_TASK`` tiles per task, so the total tile count bounds the number of hot
    keys for any input. Grids are shaped to limit replication, and neither dimension exceeds the row count of the side
    it splits. Hash collisions are harmless: the colliding keys share a grid.
    """
    key_hash = F.xxhash64(*_cast_join_keys(keys, left)).alias("_hash")
    left_keys = left.select(key_hash, F.lit(1).alias("asked"))
    if size is None:
        key_stats = left_keys.groupBy("_hash").agg(
            F.count("*").alias("n_asked"), *map(F.expr, ("1 AS n_given", "1 AS size"))
        )
    else:
        all_keys = left_keys.unionByName(
            right.select(key_hash, size.alias("size")), allowMissingColumns=True
        )
        counts = (
            F.count("asked").alias("n_asked"),
            F.count("size").alias("n_given"),
            F.sum("size").alias("size"),
        )
        key_stats = all_keys.groupBy("_hash").agg(*counts)

    # Decimal sums are order-independent, so both sides of the join get the same grids.
    cost = F.col("n_asked").cast("decimal(18,0)") * F.greatest("size", F.lit(1)).cast(
        "decimal(18,0)"
    )
    total_cost = key_stats.agg(F.sum(cost)).scalar()
    n_tiles = F.ceil(
        cost.cast("double")
        / total_cost
        * (TILES_PER_TASK * get_shuffle_partitions(left))
    )
    hot_key_stats = (
        key_stats.where("n_asked > 0")
        .withColumn("n_tiles", n_tiles)
        .where("n_tiles > 1")
    )

    balanced_columns = F.floor(
        F.sqrt(F.col("n_tiles") / F.col("n_asked") * F.col("n_given"))
    )
    target_columns = F.greatest(
        balanced_columns, F.ceil(F.col("n_tiles") / F.col("n_asked"))
    )
    n_columns = (
        F.greatest(F.least(target_columns, "n_given", "n_tiles"), F.lit(1))
        if split_answers
        else F.lit(1)
    )
    n_rows = F.least(F.ceil(F.col("n_tiles") / n_columns), "n_asked")
    return hot_key_stats.select(
        "_hash",
        n_rows.cast("int").alias("_n_rows"),
        n_columns.cast("int").alias("_n_columns"),
    )


def _cast_join_keys(keys: Sequence[str], left: DataFrame) -> list[Column]:
    return [column(key).try_cast(left.schema[key].dataType) for key in keys]
