"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# A sketch with 2^14 entries has a standard error of about 0.8%.
SKETCH_BITS = 14

# Pre-merge per-task sketches into this many groups, so that no single task merges all the sketches of a large scan.
_MERGE_GROUPS = 256

# The number of evenly spaced ranks at which a quantile sketch is queried.
_QUANTILE_POINTS = 500


def build_hll_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of at most 8 KiB per group. Sketches can be stored and merged later."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_agg(value_col, SKETCH_BITS).alias("sketch")
    )


def estimate_distinct(
    sketches: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Merge the sketches of each group and estimate its distinct count."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col)
    )


def estimate_overlaps(df: DataFrame, period_col: str, value_col: str) -> DataFrame:
    """Estimate the distinct count of the union (``n_either``) and intersection (``n_both``) of each pair of periods.

    Each period is aggregated to one theta sketch, and only sketches are paired. Periods are calendar units such as
    years, so their number doesn't grow with the data volume.
    """
    partial = _group_for_partial_merge(df, period_col).agg(
        F.theta_sketch_agg(value_col, SKETCH_BITS).alias("sketch")
    )
    sketches = partial.groupBy(period_col).agg(
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
    )
    collected = sketches.agg(
        F.sort_array(F.collect_list(F.struct(period_col, "sketch"))).alias("periods")
    )

    def compare_with_later_periods(a: Column, index: Column) -> Column:
        def estimate_pair_overlap(b: Column) -> Column:
            union_size = F.theta_sketch_estimate(
                F.theta_union(a["sketch"], b["sketch"], SKETCH_BITS)
            )
            intersection_size = F.theta_sketch_estimate(
                F.theta_intersection(a["sketch"], b["sketch"])
            )
            periods = [
                a[period_col].alias(f"{period_col}_a"),
                b[period_col].alias(f"{period_col}_b"),
            ]
            return F.struct(
                *periods,
                union_size.alias("n_either"),
                intersection_size.alias("n_both"),
            )

        return F.transform(
            F.slice("periods", index + 2, F.size("periods")), estimate_pair_overlap
        )

    pairs = collected.select(
        F.inline(F.flatten(F.transform("periods", compare_with_later_periods)))
    )
    return pairs.withColumn("n_both", F.least("n_both", "n_either"))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    percentiles: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Estimate each percentile (``pct``) per group with at most 0.3% rank error, and count ``n_values`` exactly.

    Each estimate is an actual value from the group. If ``weight`` names a column, rows are weighted without being
    replicated that many times: a row is added to one sketch per set bit of its weight. Every sketch is queried at
    evenly spaced ranks, and the resulting points are merged by weight.
    """
    row_weight = (F.col(weight) if weight else F.lit(1)).cast("bigint")
    bit_position = F.explode(F.sequence(F.lit(0), F.length(F.bin(row_weight)) - 1))
    ranks = F.expr(
        f"array({', '.join(f'{(i + 0.5) / _QUANTILE_POINTS}D' for i in range(_QUANTILE_POINTS))})"
    )
    points = (
        df.dropna(subset=[measure])
        .withColumn("_digit", bit_position)
        .where(F.bit_get(row_weight, "_digit") == 1)
        .groupBy(*keys, "_digit")
        .agg(
            F.expr("shiftleft(count(*), _digit) AS _mass"),
            F.percentile_approx(measure, ranks, 1000).alias("_points"),
        )
        .select(*keys, "_mass", F.explode("_points").alias(measure))
    )
    window = Window.partitionBy(*keys)
    weight_sums = {
        "_so_far": F.sum("_mass").over(window.orderBy(measure)),
        "_all": F.sum("_mass").over(window),
    }
    return (
        points.withColumns(weight_sums)
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where(F.col("_so_far") / F.col("_all") >= F.col("pct") / 100)
        .groupBy(*keys, "pct")
        .agg(
            F.expr(f"max(_all) DIV {_QUANTILE_POINTS} AS n_values"),
            F.min(measure).alias(measure),
        )
    )


def estimate_frequent(
    df: DataFrame, col_name: str, min_share: float, error: float
) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a column's ``n_total`` non-null values.

    Uses a single-pass frequent-items sketch. ``n_occurrences`` is within ``error * n_total`` of the exact count.
    """
    max_tracked = F.lit(math.ceil(4 / error))
    top_k = F.lit(math.ceil(1 / (min_share - error)))
    non_null = df.where(F.col(col_name).isNotNull())
    partial = _group_for_partial_merge(non_null).agg(
        F.call_function("approx_top_k_accumulate", F.col(col_name), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("n_total"),
    )
    # Group by a constant so that empty input yields no rows. Spark can't combine zero sketches.
    merged = partial.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n_total").alias("n_total"),
    )
    items = merged.select(
        F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        "n_total",
    )
    frequent = items.where(F.col("count") >= F.col("n_total") * min_share)
    return frequent.select(
        F.col("item").alias(col_name), F.col("count").alias("n_occurrences"), "n_total"
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows uniformly from each group. The input rows must be distinct.

    Selects the rows with the lowest seeded hash, so neither row order nor task retries change the sample. Each task
    shuffles only its own lowest ``size`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(F.lit(seed), *df.columns), *df.columns
    )
    return (
        df.withColumn("_draw", F.row_number().over(window))
        .where(F.col("_draw") <= size)
        .drop("_draw")
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "_group"
    )
