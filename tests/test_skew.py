"""Tests comparing skew-aware joins and the Bloom filter with plain joins."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.skew import (
    TILES_PER_TASK,
    hot_keys,
    join_large_lookup,
    join_skewed,
)
from tests.support import to_multiset, make_df, jobs_started, rows, count_shuffled_rows

N_TASKS = 211


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.shuffle.partitions": str(N_TASKS)})


def compute_skew_ratio(df: DataFrame) -> float:
    """Return the ratio of the maximum to the median partition row count, including empty partitions."""
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / max(
        median(partition_sizes + [0] * (N_TASKS - len(partition_sizes))), 1
    )


@pytest.mark.parametrize("size", [None, 1])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how, size):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN 7 WHEN 1 THEN 999 WHEN 2 THEN NULL ELSE id END AS k"
    )
    left = spark.range(0, 400, numPartitions=3).selectExpr(
        "id DIV 10 AS n", key_expr, "'x' AS other"
    )
    right = make_df(
        "other string, k int, v int",
        [("x", k, v % 9) for v, k in enumerate([None, 3, 4, 4, *[7] * 40])],
    )
    joined = join_skewed(left, right, ["k", "other"], "n", how, size and F.lit(size))
    assert to_multiset(joined) == to_multiset(left.join(right, ["k", "other"], how))


def test_skew_join_handles_empty_inputs():
    non_empty = make_df("k int, n int", [(1, 2)])
    empty = make_df("k int, v int")
    assert rows(join_skewed(non_empty, empty, ["k"], "n", "left", F.lit(1))) == [
        (1, 2, None)
    ]
    assert rows(join_skewed(empty, non_empty, ["k"], "v", size=F.lit(1))) == []


@pytest.mark.parametrize(
    ("n_rows", "hot"), [(9000, "0"), (900_000, "0"), (9000, "NULL")]
)
def test_hot_key_is_evenly_distributed_at_any_input_size(
    spark, many_tasks, n_rows, hot
):
    left = spark.range(0, n_rows, numPartitions=1).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id) AS k"
    )
    assert (
        compute_skew_ratio(
            join_skewed(left, spark.range(n_rows).toDF("k"), ["k"], "id", "left")
        )
        < 2
    )


def test_infrequent_key_with_large_payload_is_split(spark, many_tasks):
    left = spark.range(200_000).selectExpr("id", "if(id < 1000, 0, id) AS k")
    right = spark.range(200_000).selectExpr(
        "id AS k", "sequence(1, if(id = 0, 100, 1)) AS items"
    )
    joined = join_skewed(left, right, ["k"], "id", size=F.size("items"))
    assert compute_skew_ratio(joined.select(F.explode("items"))) < 2


def test_high_fanout_matches_are_spread_across_partitions(spark, many_tasks):
    right = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS v")
    assert (
        compute_skew_ratio(
            join_skewed(spark.range(30_000).toDF("k"), right, ["k"], "k", size=F.lit(1))
        )
        < 2
    )


def test_skew_join_is_lazy_and_replicates_only_hot_key(spark):
    left = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    right = spark.range(5000).selectExpr("id AS k", "id AS answer")
    with jobs_started(spark) as jobs:
        joined = join_skewed(left, right, ["k"], "id")
    n_tiles = 4 * TILES_PER_TASK // 3
    assert not jobs and [
        grid[1:] for grid in rows(hot_keys(left, right, ["k"], None))
    ] == [(n_tiles, 1)]
    assert count_shuffled_rows(joined, "answer") == [4999 + n_tiles]


@pytest.mark.parametrize(
    ("limit", "n_shuffled"), [("10m", []), ("-1", [8999 + 4 * TILES_PER_TASK // 3])]
)
def test_join_large_lookup_broadcasts_or_replicates_only_hot_key(
    spark, configure, limit, n_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    facts = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id + 100) AS k")
    lookup = spark.range(9000).selectExpr("id AS k", "id AS answer")
    joined = join_large_lookup(facts, lookup, "k", "left")
    assert count_shuffled_rows(joined, "answer") == n_shuffled and to_multiset(
        joined
    ) == to_multiset(facts.join(lookup, "k", "left"))


@pytest.mark.parametrize(("max_words", "most_strays"), [(2**21, 1000), (256, 20_000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_words, most_strays
):
    table = spark.range(100_000).selectExpr("id", "string(id % 7) AS part")
    filter_keys = table.where("id % 50 = 0").selectExpr("INT(id) AS id", "part")
    with jobs_started(spark) as jobs:
        filtered = apply_bloom_filter(table, filter_keys, ["id", "part"], max_words)
    n_matches, n_false_positives = filtered.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 > 0)"
    ).first()
    assert not jobs and n_matches == 2000 and n_false_positives < most_strays
    assert apply_bloom_filter(
        table, filter_keys.where("part = 'none'"), ["id"]
    ).isEmpty()
