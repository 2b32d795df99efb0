"""Test that the models beat naive baselines on held-out data, avoid data leakage, and handle messy or empty input."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from itertools import product
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.indicators.calls import get_first_imports, observations
from tallyhouse.plans.indicators.duckdb_sql import YEAR_TABLE
from tallyhouse.plans.learning import queries
from tallyhouse.plans.learning.fail_risk import predict_failures
from tallyhouse.plans.learning.forecast import forecast_last_year
from tallyhouse.plans.learning.regression import fit_linear
from tallyhouse.plans.learning.revenue import predict_revenue
from tallyhouse.plans.learning.suggestions import suggest_subjects
from tallyhouse.plans.university.duckdb_sql import with_marks_ctes
from tallyhouse.plans.university.records import HELPER_VIEWS, open_records
from tallyhouse.sources.catalog import Catalog, read_table
from tests.messy import write_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_dir,
    duckdb_over,
    make_df,
    rows,
)


def index_predictions_by_key(predictions: list[tuple], n_keys: int) -> dict:
    return {row[:n_keys]: row[-1] for row in predictions}


def test_least_squares_recovers_line_and_predicts_zero_without_training_data(spark):
    points_df = spark.range(100).selectExpr(
        "id * 1D AS x", "5D AS constant", "3D - 2 * id AS y"
    )
    max_error_df = points_df.select(
        F.max(F.abs(fit_linear(points_df, ["x", "constant"], "y") - F.col("y")))
    )
    assert max_error_df.first()[0] < 1e-3
    assert points_df.select(fit_linear(points_df.limit(0), ["x"], "y")).first()[0] == 0


def test_fail_risk_ranks_failures_higher_without_leakage(spark, tmp_path):
    scored_pdf = queries.fail_risks(spark, data_dir("sf0.01")).toPandas()
    n_failed = scored_pdf.failed.sum()
    ranks = scored_pdf.fail_probability.rank()
    auc = (ranks[scored_pdf.failed].sum() - n_failed * (n_failed + 1) / 2) / (
        n_failed * (len(scored_pdf) - n_failed)
    )
    assert (
        len(scored_pdf) > 3000
        and scored_pdf.fail_probability.between(0, 1).all()
        and auc > 0.8
    )

    catalog = open_records(spark, data_dir("sf0.01"))
    enrolments_df = catalog.course_enrolments.join(
        catalog.course_terms.select("course_id", "year"), "course_id", "left"
    )
    inverted_marks_df = enrolments_df.withColumn(
        "mark", F.expr("if(year >= 2012, 100 - mark, mark)")
    ).drop("year")
    rescored_df = predict_failures(
        catalog.extended({"course_enrolments": inverted_marks_df}),
        str(tmp_path / "model"),
    )
    assert index_predictions_by_key(rows(rescored_df), 2) == pytest.approx(
        index_predictions_by_key(list(scored_pdf.itertuples(index=False)), 2)
    )


def test_revenue_model_beats_mean_baseline_without_leakage(spark):
    movies_df = read_table(spark, data_dir("sf0.1"), "movies")
    predictions = predict_revenue(movies_df).collect()
    baseline = fmean(
        math.log(film.revenue) for film in predictions if film.split == "train"
    )
    held_out = [
        (math.log(actual), math.log(predicted))
        for _, split, actual, predicted in predictions
        if split == "test"
    ]
    assert median(abs(a - b) for a, b in held_out) < 0.55 * median(
        abs(a - baseline) for a, _ in held_out
    )

    inflated_df = movies_df.withColumn(
        "revenue", F.expr("if(movie_id % 5 = 0, revenue * 100, revenue)")
    )
    assert index_predictions_by_key(
        rows(predict_revenue(inflated_df)), 1
    ) == pytest.approx(index_predictions_by_key(predictions, 1))


def test_predicted_revenue_is_finite_for_extreme_and_missing_features():
    edge_values = [None, float("nan"), float("inf"), -5.0, 1e300]
    movies = [
        dict(movie_id=n, budget=1e6, revenue=x, popularity=x, vote_average=x)
        for n, x in enumerate(edge_values)
    ]
    predictions = predict_revenue(
        make_df("movies", [*movies, {"movie_id": 9, "budget": float("inf")}])
    ).collect()
    assert len(predictions) == 6 and all(
        0 < film.predicted_revenue < math.inf for film in predictions
    )


def test_forecast_beats_last_value_baseline_without_leakage(spark):
    observations_df = observations(
        get_first_imports(read_table(spark, data_dir("sf0.01"), "indicator_calls"))
    )
    forecasts = rows(forecast_last_year(observations_df))
    errors = [
        (abs(predicted / actual - 1), abs(last / actual - 1))
        for _, _, last, actual, predicted in forecasts
        if actual
    ]
    assert len(errors) > 500 and median(
        model_error for model_error, _ in errors
    ) < 0.6 * median(baseline_error for _, baseline_error in errors)
    history_only_forecasts = rows(
        forecast_last_year(observations_df.where("year < 2017"))
    )
    assert index_predictions_by_key(history_only_forecasts, 2) == pytest.approx(
        index_predictions_by_key(forecasts, 2)
    )


def check_suggestions(suggestions: list[tuple], folder: str) -> list[bool]:
    """Assert that each suggestion list is complete and valid. Return a hit flag per student who took a new subject."""
    conn = duckdb_over(folder)
    courses_sql = "courses JOIN semesters USING (semester_id)"
    offerings = conn.sql(
        f"SELECT subject_id FROM {courses_sql} WHERE acad_year = 2013 AND term = 'S1'"
    )
    offered = {subject for (subject,) in offerings.fetchall()}
    enrolments_sql = f"SELECT student_id, subject_id, acad_year, term FROM {courses_sql} JOIN course_enrolments USING (course_id)"
    history = defaultdict(set)
    upcoming = defaultdict(set)
    students = set()
    rankings = defaultdict(dict)
    for student, subject, year, term in conn.sql(
        f"{enrolments_sql} WHERE acad_year IS NOT NULL"
    ).fetchall():
        if year <= 2012:
            history[student].add(subject)
        if (year, term) == (2012, "S2"):
            students.add(student)
        if (year, term) == (2013, "S1"):
            upcoming[student].add(subject)
    for student, position, subject in suggestions:
        rankings[student][subject] = position
    assert rankings.keys() <= students
    for student in students:
        candidates = offered - history[student]
        assert rankings[student].keys() <= candidates
        assert sorted(rankings[student].values()) == list(
            range(1, min(5, len(candidates)) + 1)
        )
    continuing_students = [
        student for student in students if upcoming[student] - history[student]
    ]
    return [
        bool(upcoming[student] & rankings[student].keys())
        for student in continuing_students
    ]


def test_suggestions_meet_hit_rate_threshold_without_leakage(spark):
    suggestions = rows(queries.subject_suggestions(spark, data_dir("sf0.01")))
    hits = check_suggestions(suggestions, data_dir("sf0.01"))
    assert len(hits) > 150 and fmean(hits) > 0.65

    catalog = open_records(spark, data_dir("sf0.01"))
    history_df = catalog.course_enrolments.join(
        catalog.course_terms.where("year > 2012"), "course_id", "left_anti"
    )
    history_only_suggestions_df = suggest_subjects(
        catalog.extended({"course_enrolments": history_df}), (2012, "S2"), (2013, "S1")
    )
    assert to_multiset(history_only_suggestions_df) == to_multiset(suggestions)


def test_predictions_are_complete_on_messy_tables(spark, tmp_path):
    folder = write_tables(tmp_path, seed=3)
    check_suggestions(rows(queries.subject_suggestions(spark, folder)), folder)
    reference_sql_by_query = {
        queries.fail_risks: with_marks_ctes(
            """
            SELECT student_id, course_id, mark < 50 AS failed
            FROM marked JOIN courses USING (course_id) JOIN semesters USING (semester_id) WHERE acad_year >= 2012"""
        ),
        queries.revenue_estimates: """
            SELECT movie_id, if(revenue IS NULL, 'unknown', if(movie_id % 5 = 0, 'test', 'train')) AS split, revenue
            FROM (SELECT movie_id, max(revenue) FILTER (revenue > 0) AS revenue FROM movies
                  WHERE budget > 0 GROUP BY movie_id)""",
        queries.indicator_forecasts: f"""
            SELECT indicator_code, country, y2016 AS last_value, y2017 AS actual FROM ({YEAR_TABLE})
            WHERE y2015 > 0 AND y2016 > 0""",
    }
    for query, sql in reference_sql_by_query.items():
        predictions_df = query(spark, folder)
        assert (
            assert_matches_sql(
                predictions_df.drop(predictions_df.columns[-1]), sql, folder
            )
            > 0
        )
        assert all(0 < row[-1] < math.inf for row in rows(predictions_df))


def test_forecast_extrapolates_constant_growth_despite_gaps_and_negative_values():
    rates = {f"Country {i}": 0.8 + i / 50 for i in range(20)}
    years = (2012, 2014, 2015, 2016, 2017)
    entries = [
        ("X", name, 0, year, 100 * rates[name] ** (year - 2012))
        for name, year in product(rates, years)
    ]
    entries += [
        ("X", "Country 0", 0, 2013, -1.0),
        ("X", "Country 1", 9, 2016, 1e9),
        ("X", None, 0, 2016, 1.0),
    ]
    schema = "indicator_code string, country string, pos int, year int, value double"
    forecasts = forecast_last_year(make_df(schema, entries)).collect()
    assert len(forecasts) == 20 and all(
        row.forecast == pytest.approx(row.actual, rel=1e-2) for row in forecasts
    )


def make_catalog_from_results(
    results: list[tuple[int, int, int, int | None]],
) -> Catalog:
    """Build a catalog from (student, year, subject, mark) tuples, with subjects 0-9 offered in S1 of every year."""
    tables = {
        "semesters": [(year, year, "S1") for year in range(2009, 2014)],
        "courses": [
            (year * 10 + subject, subject, year)
            for year in range(2009, 2014)
            for subject in range(10)
        ],
        "course_enrolments": [
            (
                entry_id,
                student,
                year * 10 + subject,
                mark,
                None,
                None,
                datetime(year, 7, 1),
            )
            for entry_id, (student, year, subject, mark) in enumerate(results)
        ],
    }
    return Catalog(
        {name: make_df(name, table_rows) for name, table_rows in tables.items()}
    ).extended(HELPER_VIEWS)


def test_fail_risk_is_high_for_low_marks_and_intermediate_for_unseen_student(tmp_path):
    results = [
        (
            student,
            year,
            subject,
            35 + 40 * (student % 2) + (student + year + subject) % 10,
        )
        for student, year, subject in product(range(12), range(2009, 2013), range(3))
    ]
    unseen_student = (99, 2012, 9, 60)
    null_mark = (0, 2012, 8, None)
    invalid_mark = (1, 2012, 8, 250)
    scored_df = predict_failures(
        make_catalog_from_results([*results, unseen_student, null_mark, invalid_mark]),
        str(tmp_path / "model"),
    )
    rows_by_risk = scored_df.orderBy("fail_probability").collect()
    assert [row.failed for row in rows_by_risk] == [False] * 19 + [True] * 18
    assert rows_by_risk[18].student_id == 99


def test_suggests_remaining_subjects_in_same_field_of_study():
    graduates = [
        (student, 2011, student % 2 * 3 + offset, None)
        for student in range(40)
        for offset in range(3)
    ]
    all_but_one_subject = [(72, 2012, subject, None) for subject in range(9)]
    catalog = make_catalog_from_results(
        [
            *graduates,
            *all_but_one_subject,
            (70, 2012, 0, None),
            (71, 2012, 4, None),
            (71, 2012, 4, 50),
        ]
    )
    suggestions_df = suggest_subjects(
        catalog, current=(2012, "S1"), upcoming=(2013, "S1"), k=2
    )
    assert to_multiset(suggestions_df.drop("position")) == to_multiset(
        [(70, 1), (70, 2), (71, 3), (71, 5), (72, 9)]
    )
