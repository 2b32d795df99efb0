"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join_for_grouping, aggregate_for_skew_join
from tallyhouse.operators.lookups import join_lookup, filter_to_value_range
from tallyhouse.operators.numbering import sort_balanced
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.plans.films import queries as films
from tallyhouse.plans.indicators import queries as indicators
from tallyhouse.plans.indicators.replay import sessionize_calls
from tallyhouse.plans.university import queries as university
from tallyhouse.plans.university.records import get_enrolment_entries, open_records
from tallyhouse.sources.scratch import materialize
from tests.support import to_multiset, data_dir


def plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final plan if the DataFrame has been collected."""
    return get_executed_plan(df).split("== Initial Plan ==")[0]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_report_uses_column_pruning_and_predicate_pushdown(spark):
    plan_text = plan(university.rooms_used(spark, data_dir("sf0.01")))
    assert (
        "classes:array<struct<room_no:string,room_name:string,room_type:string>>"
        in plan_text
    )
    assert (
        "EqualTo(subject_code,INFX9310)" in plan_text
        and "EqualTo(acad_year,2013)" in plan_text
    )
    assert "syllabus" not in plan_text and "homepage" not in plan_text


@pytest.mark.parametrize(
    ("query", "n_parses"),
    [
        (films.clean_casts, 1),
        (films.largest_casts, 1),
        (films.top_character_tokens, 1),
        (indicators.year_table, 2),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, query, n_parses):
    assert plan(query(spark, data_dir("sf0.01"))).count("from_json(") == n_parses


def test_rank_answers_reuses_parsed_responses(spark):
    result = indicators.rank_answers(spark, data_dir("sf0.001"))
    result.collect()
    assert plan(result).count(
        "from_json("
    ) <= 2 and "ReusedExchange" in get_executed_plan(result)


def test_versions_are_partially_aggregated_before_shuffle(spark):
    plan_text = plan(open_records(spark, data_dir("sf0.01")).marks)
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("partial_max")


def test_lookup_is_broadcast_only_below_threshold(spark, configure):
    records = open_records(spark, data_dir("sf0.001"))
    assert re.search(
        r"BroadcastHashJoin \[course_id.*BuildRight",
        plan(get_enrolment_entries(records, records.courses)),
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in plan(get_enrolment_entries(records, records.courses))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_spreads_duplicates_across_partitions(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 999 WHEN 2 THEN id END AS key"
    facts = spark.range(0, 1200, numPartitions=8).selectExpr(key_expr)
    lookup = spark.range(5, 500).selectExpr("id AS key")
    joined = join_lookup(facts, lookup, "key", how)
    assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", how))
    key_partitions = joined.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(
            {
                partition_id
                for key, partition_id in key_partitions
                if key == (999 if how == "left_anti" else 7)
            }
        )
        > 1
    )


@pytest.mark.parametrize("name", ["id", "day"])
def test_range_filter_skips_files_outside_range(spark, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = materialize(
        spark.range(0, 1000, numPartitions=10).selectExpr(
            "id", "date_from_unix_date(id) AS day"
        )
    )
    filtered = filter_to_value_range(table, table.where("id IN (125, 134)"), name)
    assert len(filtered.collect()) == 10
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


def test_timestamp_range_filter_is_exact_in_daylight_saving_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamp_expr = (
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2020-03-08 00:00:00.000001') AS at"
    )
    table = spark.range(1000).selectExpr("id", timestamp_expr)
    assert (
        filter_to_value_range(table, table.where("id IN (125, 134)"), "at").count()
        == 10
    )


def test_ensure_min_parallelism_repartitions_only_inputs_with_too_few_partitions(spark):
    assert "Exchange" in plan(
        ensure_min_parallelism(spark.range(0, 100, numPartitions=1))
    )
    assert "Exchange" not in plan(
        ensure_min_parallelism(spark.range(0, 100, numPartitions=3))
    )


def test_hot_join_key_is_split_without_forced_skew_optimization(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS member"
    )
    sizes = aggregate_for_skew_join(facts, ["key"], F.count("*").alias("size"))
    grouped = (
        skew_join_for_grouping(facts, sizes, ["key"])
        .groupBy("key", "member")
        .agg(F.max("size"))
    )
    assert len(grouped.collect()) == 60_000
    assert "skew=true" in plan(grouped)


def test_sort_balanced_spreads_duplicates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, id, 2000) AS n"
    )
    sorted_rows = (
        sort_balanced(skewed, "n").withColumn("task", F.spark_partition_id()).collect()
    )
    assert [row.n for row in sorted_rows] == sorted(row.n for row in sorted_rows)
    assert len({row.task for row in sorted_rows if row.n == 2000}) == 4


def test_sessionize_calls_spreads_hot_indicator_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calls = spark.range(4000).selectExpr(
        "id AS call_id",
        "0 AS called_at",
        "'HOT' AS indicator_code",
        "if(id % 10 = 9, 'delete', 'get') AS verb",
    )
    sessionized = sessionize_calls(calls)
    assert len(sessionized.inputFiles()) == 4
    assert sessionized.where("spell <> call_id DIV 10").isEmpty()


@pytest.mark.parametrize("report", [university.best_minimum, university.top_students])
def test_report_with_ties_deduplicates_feed_once(spark, report):
    result = report(spark, data_dir("sf0.01"))
    result.collect()
    assert plan(result).count(
        "partial_max(struct(recorded_at"
    ) <= 1 and "ReusedExchange" in get_executed_plan(result)
