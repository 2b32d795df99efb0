"""Counts, shares and rates. All use partial aggregation before any shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import int_percent, rounded_ratio
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.joins import aggregate_for_skew_join
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.sizing import fits_broadcast


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute multiple result rows in a single pass. Each row maps column names to aggregates or constants."""
    records = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return df.agg(F.array(*records).alias("_rows")).select(F.inline("_rows"))


def value_counts(df: DataFrame, col_name: str, weight: str | None = None) -> DataFrame:
    """Return each non-null value of a column with its ``count``, optionally weighted by the ``weight`` column."""
    occurrences = F.sum(weight) if weight else F.count("*")
    return (
        df.where(F.col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(occurrences.alias("count"))
    )


def with_share_pct(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Add ``share_pct``, each count as a percentage of the total, rounded half up to one decimal place."""
    with_total = counts.withColumn("_whole", counts.agg(F.sum(count_col)).scalar())
    return with_total.withColumn(
        "share_pct", rounded_ratio(F.col(count_col) * 100, "_whole", 4, 1)
    ).drop("_whole")


def value_shares(df: DataFrame, col_name: str, weight: str | None = None) -> DataFrame:
    """Return each non-null value of a column with its ``count`` and its ``share_pct`` of the total."""
    return with_share_pct(value_counts(df, col_name, weight))


def cohort_share(
    df: DataFrame, keys: Sequence[str], member: str, in_cohort: Column
) -> DataFrame:
    """Count distinct members (``n_members``) and cohort members (``n_cohort``) per group; truncate ``cohort_pct``."""
    members = (
        df.where(F.col(member).isNotNull())
        .groupBy(*keys, member)
        .agg(F.bool_or(in_cohort).alias("_in"))
    )
    counts = members.groupBy(*keys).agg(
        F.count("*").alias("n_members"), F.count_if("_in").alias("n_cohort")
    )
    return counts.withColumn("cohort_pct", int_percent("n_cohort", "n_members"))


def success_rate(
    df: DataFrame, keys: Sequence[str], attempted: Column, succeeded: Column
) -> DataFrame:
    """Compute ``attempts``, ``successes`` and ``rate`` per group. The rate is null if there are no attempts."""
    counts = df.groupBy(*keys).agg(
        F.count_if(attempted).alias("attempts"),
        F.count_if(attempted & succeeded).alias("successes"),
    )
    return counts.withColumn("rate", rounded_ratio("successes", "attempts", 4, 2))


def filter_parents_by_thresholds(
    children: DataFrame,
    members: DataFrame,
    parent: str,
    child: str,
    member: str,
    min_children: int,
    min_members: int,
) -> DataFrame:
    """Return parents with at least ``min_children`` children that each have at least ``min_members`` distinct members.

    ``children`` has one row per child. Only parents with enough children overall are candidates. If ``members`` is
    large, a Bloom filter drops non-candidate rows during the scan, so no task has to buffer members for a join.
    """
    eligible_parents = aggregate_for_skew_join(
        children, [parent], F.count("*").alias("_size")
    ).where(F.col("_size") >= min_children)
    candidates = children.join(eligible_parents, parent, "left_semi").select(
        parent, child
    )
    pairs = members.select(child, member)
    filtered_pairs = (
        pairs
        if fits_broadcast(pairs)
        else apply_bloom_filter(pairs, candidates, [child])
    )
    member_counts = filtered_pairs.groupBy(child).agg(
        F.count_distinct(member).alias("_members")
    )
    qualifying = candidates.join(
        member_counts.where(F.col("_members") >= min_members), child, "left_semi"
    )
    return (
        qualifying.groupBy(parent)
        .agg(F.count("*").alias("n_children"))
        .where(F.col("n_children") >= min_children)
    )


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    aliases: Mapping[object, str],
    measure: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot on a category, taking the maximum of the measure. Cells with no rows are null.

    ``aliases`` maps each category value to its output column. ``extra_aggs`` are aggregates over the whole group, which
    ``GroupedData.pivot`` can't add. This uses a single aggregation, whereas ``pivot`` needs two.
    """
    cells = [
        F.max(F.when(F.col(category) == value, F.col(measure))).alias(name)
        for value, name in aliases.items()
    ]
    return df.groupBy(*keys).agg(*extra_aggs, *cells)


def with_series_size(df: DataFrame, label: str) -> DataFrame:
    """Drop rows with a null label and add ``series_size``, the number of rows with the same label."""
    labelled = df.where(F.col(label).isNotNull())
    return join_lookup(
        labelled, labelled.groupBy(label).agg(F.count("*").alias("series_size")), label
    )


def count_distinct_members(
    links: DataFrame,
    members: DataFrame,
    owner: str,
    group: str,
    member: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact distinct member count across each owner's groups. Both inputs must contain distinct pairs.

    An owner's largest group contributes its size, and only the members of the other groups are expanded and anti-joined
    against it. This avoids a join explosion for groups with both many owners and many members.
    """
    group_sizes = members.groupBy(group).agg(F.count("*").alias("_size"))
    links_with_size = join_lookup(links, group_sizes, group)
    largest = aggregate_for_skew_join(
        links_with_size, [owner], F.max(F.struct("_size", group)).alias("_largest")
    )
    other_groups = (
        links.join(largest, owner)
        .where(F.col(group) != F.col("_largest")[group])
        .select(group, owner, "_largest")
    )
    other_members = join_lookup(members, other_groups, group).select(
        owner, F.col("_largest")[group].alias(group), member
    )
    extra = (
        other_members.join(members, [group, member], "left_anti")
        .distinct()
        .select(owner, F.lit(1).alias(output_col))
    )
    partial_counts = largest.select(
        owner, F.col("_largest._size").alias(output_col)
    ).unionByName(extra)
    return partial_counts.groupBy(owner).agg(F.sum(output_col).alias(output_col))
