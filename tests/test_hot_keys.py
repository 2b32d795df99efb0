"""Test that a hot key holding a third of the rows is spread across tasks when broadcast joins are disabled."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import filter_parents_by_thresholds
from tallyhouse.operators.joins import natural_join
from tallyhouse.plans.films import queries as films
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.plans.indicators import queries as indicators
from tallyhouse.plans.indicators.reads import lookup_values, rank_years
from tallyhouse.plans.learning.fail_risk import build_enrolment_features
from tallyhouse.plans.university import explore
from tallyhouse.plans.university import queries as university
from tallyhouse.plans.university.records import open_records
from tests.support import data_dir, count_shuffled_rows
from tests.test_plans import plan
from tests.test_skew import N_TASKS, compute_skew_ratio


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def measure_max_task_share(hot_key_df: DataFrame) -> float:
    rows_per_task = Counter(
        row.task
        for row in hot_key_df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("answer", [rank_years, lookup_values])
@pytest.mark.parametrize("n_collections", [1, 9000])
def test_hot_indicator_code_results_are_evenly_distributed(
    spark, configure, answer, n_collections
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(N_TASKS),
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    entry_exprs = (
        "'Label' AS indicator_value",
        "explode(array(0, 1, 2)) AS pos",
        "'A' AS country",
        "2015 AS year",
    )
    observations_df = spark.range(n_collections).selectExpr(
        "id", "string(id) AS indicator_code", *entry_exprs, "1D AS value"
    )
    code_expr = "string(if(id % 3 = 0, 0, id)) AS indicator_code"
    request_exprs = code_expr, "2015 AS obs_year", "'' AS top_spec", "'A' AS country"
    requests_df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "id AS call_id", *request_exprs
    )
    assert compute_skew_ratio(answer(observations_df, requests_df)) <= 3


@pytest.mark.parametrize("hot", ["NULL", "0"])
def test_tiled_join_spreads_hot_key_across_tasks(spark, hot):
    left_df, right_df = (
        spark.range(3000).selectExpr(
            f"if(id % 3 = 0, {hot}, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    rows_per_task = (
        natural_join(left_df, right_df, null_safe=True, tiled=True)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in rows_per_task) == 1_002_000
        and max(n for _, n in rows_per_task) < 700_000
    )


@pytest.mark.parametrize("hot", ["NULL", "0"])
def test_hot_or_null_supervisor_id_is_spread_across_tasks(spark, tmp_path, hot):
    columns = (
        "id AS person_id",
        "true AS is_staff",
        f"if(id % 3 = 0, {hot}, id) AS supervisor_id",
    )
    spark.range(900).selectExpr(*columns).write.parquet(
        str(tmp_path / "people.parquet")
    )
    assert (
        measure_max_task_share(
            explore.staff_supervisors(spark, str(tmp_path)).where("person_id % 3 = 0")
        )
        < 0.8
    )


def test_weighted_credits_spreads_hot_key_without_replicating_other_keys(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    credits_df = spark.range(0, 9000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 0, id) AS movie_id"
    )
    movies_df = spark.range(9000).selectExpr(
        "id AS movie_id", "1D AS budget", "2D AS revenue"
    )
    weighted_df = FilmTables(movies_df, credits_df).weighted_credits()
    assert 9000 <= sum(count_shuffled_rows(weighted_df, "n_films")) < 9200
    assert measure_max_task_share(weighted_df.where("movie_id % 3 = 0")) < 0.2


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (indicators.import_statuses, ["indicator_code"]),
        (indicators.replayed_statuses, ["indicator_code, spell"]),
        (university.prerequisite_coverage, ["code"]),
        (university.teaching_load, ["course_id"]),
        (films.films_by_release, ["day"]),
        (
            lambda spark, folder: build_enrolment_features(
                open_records(spark, folder), 2011
            ),
            ["subject_id, year"],
        ),
    ],
)
def test_skew_prone_join_keys_are_salted(spark, query, hot_keys):
    join_keys = re.findall(
        r"Join \[(.*?)\]",
        re.sub(r"#\d+L?", "", plan(query(spark, data_dir("sf0.001")))),
    )
    assert all(
        keys not in join_keys
        and {f"{keys}, _salt", f"xxhash64({keys}, 42)"} & {*join_keys}
        for keys in hot_keys
    )


def test_intake_is_filtered_before_marks_are_resolved(spark):
    plan_text = plan(university.intake_standing(spark, data_dir("sf0.001")))
    assert re.search(
        r"partial_max\(struct.*Join \[student_id[^\n]*LeftSemi", plan_text, re.DOTALL
    )


def test_enrolments_are_filtered_by_semester_and_intake_before_shuffle(spark):
    folder = data_dir("sf0.01")
    catalog = open_records(spark, folder)
    enrolments_df = catalog.course_enrolments.join(
        catalog.course_terms.where("year = 2011 AND term = 'S1'"), "course_id"
    )
    intake_df = catalog.people.where("string(campus_no) LIKE '313%'").selectExpr(
        "person_id AS student_id"
    )
    n_matching = enrolments_df.join(intake_df, "student_id").count()
    n_shuffled = max(
        count_shuffled_rows(university.intake_standing(spark, folder), "entry_id")
    )
    assert (
        0
        < n_matching
        <= n_shuffled
        < n_matching + 0.01 * catalog.course_enrolments.count()
    )


def test_students_without_program_are_filtered_out_before_shuffle(spark, tmp_path):
    program_enrolment_exprs = (
        "id AS enrolment_id",
        "id AS student_id",
        "id % 2 AS semester_id",
    )
    tables = {
        "course_enrolments": spark.range(20_000).selectExpr(
            "id AS student_id", "0L AS course_id"
        ),
        "courses": spark.range(1).selectExpr("id AS course_id", "id AS semester_id"),
        "program_enrolments": spark.range(200).selectExpr(*program_enrolment_exprs),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    active_df = explore.active_program_enrolments(spark, str(tmp_path))
    assert max(count_shuffled_rows(active_df, "student_id")) < 500
    assert sorted(row.enrolment_id for row in active_df.collect()) == list(
        range(0, 200, 2)
    )


def test_nested_threshold_filters_and_preaggregates_members_before_shuffle(spark):
    children_df = spark.range(1000).selectExpr(
        "id AS child", "if(id < 10, -1, id) AS parent"
    )
    members_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "id % 1000 AS child", "id % 3 AS member"
    )
    parents_df = filter_parents_by_thresholds(
        children_df,
        members_df,
        "parent",
        "child",
        "member",
        min_children=10,
        min_members=3,
    )
    assert max(count_shuffled_rows(parents_df, "member")) < 1000
    assert [tuple(row) for row in parents_df.collect()] == [(-1, 10)]
