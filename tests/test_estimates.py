"""Test the error bounds of sketches and samples on inputs large enough to force approximation."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import sketches
from tallyhouse.plans.films import duckdb_sql
from tallyhouse.plans.films import queries as films
from tallyhouse.plans.university import queries as university
from tests.messy import write_tables
from tests.support import to_multiset, data_dir, duckdb_over, make_df, rows


@pytest.fixture(scope="module", params=["given", "messy"])
def folder(request, tmp_path_factory):
    return (
        data_dir("sf0.1")
        if request.param == "given"
        else write_tables(tmp_path_factory.mktemp("messy"), seed=4)
    )


@pytest.fixture
def exact(folder):
    return lambda sql: duckdb_over(folder).sql(sql).fetchall()


def test_unit_headcounts(spark, folder, exact):
    exact_counts = exact("""
        SELECT offered_by, coalesce(acad_year::VARCHAR, 'all'), count(DISTINCT student_id)
        FROM course_enrolments JOIN courses USING (course_id) JOIN subjects USING (subject_id)
        JOIN semesters USING (semester_id) WHERE offered_by IS NOT NULL AND acad_year IS NOT NULL
        GROUP BY offered_by, ROLLUP (acad_year)""")
    estimates = {
        row[:2]: row[2]
        for row in rows(university.estimated_unit_headcounts(spark, folder))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.04, abs=2
    )


def test_retention_between_years(spark, folder, exact):
    students = exact("""
        SELECT acad_year, list(student_id) FROM program_enrolments JOIN semesters USING (semester_id)
        WHERE acad_year IS NOT NULL GROUP BY acad_year""")
    ids_by_year = {year: set(ids) for year, ids in students}
    estimates = rows(university.estimated_retention(spark, folder))
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        (a, b) for a in ids_by_year for b in ids_by_year if a < b
    )
    for a, b, n_union, n_overlap in estimates:
        exact_union = len(ids_by_year[a] | ids_by_year[b])
        exact_overlap = len(ids_by_year[a] & ids_by_year[b])
        assert (n_union, n_overlap) == pytest.approx(
            (exact_union, exact_overlap), abs=max(2, 0.04 * exact_union)
        )


def test_overlap_estimates_beyond_sketch_capacity(spark):
    members_df = spark.range(600_000).selectExpr(
        "id DIV 300000 AS year", "id - id DIV 300000 * 100000 AS member"
    )
    ((_, _, n_union, n_overlap),) = rows(
        sketches.estimate_overlaps(members_df, "year", "member")
    )
    assert (n_union, n_overlap) == pytest.approx((500_000, 100_000), abs=15_000)


def test_success_quantiles(spark, folder, exact):
    values_by_language = dict(
        exact(
            f"""SELECT language, list(success_impact ORDER BY success_impact) FROM ({duckdb_sql.LANGUAGE_SERIES})
                  WHERE success_impact IS NOT NULL GROUP BY language"""
        )
    )
    estimates = rows(films.success_quantiles(spark, folder))
    assert to_multiset(row[:2] for row in estimates) == to_multiset(
        product(values_by_language, (5, 25, 50, 75, 95))
    )
    for language, pct, n_films, estimate in estimates:
        ranks = [
            rank
            for rank, value in enumerate(values_by_language[language], start=1)
            if value == estimate
        ]
        assert n_films == len(values_by_language[language])
        assert (
            min(abs(rank - n_films * pct / 100) for rank in ranks) <= n_films / 100 + 1
        )


def test_weighted_quantiles_handle_large_weights_without_exploding_rows():
    weights = [1 + value % 7 for value in range(30_000)]
    skewed_rows = [
        ("heavy", float(value), 10**12 if value == 7 else 3) for value in range(100)
    ]
    df = make_df(
        "g string, x double, n bigint",
        [("even", float(x), n) for x, n in enumerate(weights)] + skewed_rows,
    )
    estimates = rows(
        sketches.estimate_quantiles(
            df.repartition(4), ["g"], "x", [5, 50, 95], weight="n"
        )
    )
    assert to_multiset(row for row in estimates if row[0] == "heavy") == to_multiset(
        ("heavy", p, 10**12 + 297, 7) for p in (5, 50, 95)
    )
    for _, pct, n_values, estimate in (row for row in estimates if row[0] == "even"):
        assert n_values == sum(weights)
        assert sum(weights[: int(estimate)]) / n_values == pytest.approx(
            pct / 100, abs=0.003
        )


def assert_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated_counts = {name: count for name, count, _ in estimates}
    assert {n_total for _, _, n_total in estimates} == {total}
    assert {
        name for name, count in exact_counts.items() if count > 0.005 * total
    } <= estimated_counts.keys()
    for name, count in estimated_counts.items():
        assert (
            exact_counts[name] >= 0.003 * total
            and abs(count - exact_counts[name]) <= 0.001 * total
        )


def test_frequent_characters(spark, folder):
    names_df = films.cast_records(spark, folder).select("character_name").dropna()
    assert_heavy_hitters(
        rows(films.frequent_characters(spark, folder)),
        Counter(name for (name,) in rows(names_df)),
    )


def test_frequent_values_in_high_cardinality_column(spark):
    def make_name(n: int) -> str:
        return (
            ""
            if n % 3 == 0
            else "often" if n % 120 == 1 else "seldom" if n % 360 == 2 else str(n)
        )

    names = [make_name(n) for n in range(200_000)]
    df = make_df("name string", zip([*names, None])).repartition(5)
    assert_heavy_hitters(
        rows(sketches.estimate_frequent(df, "name", 0.004, 0.001)), Counter(names)
    )
    assert (
        rows(
            sketches.estimate_frequent(
                df.where(F.col("name").isNull()), "name", 0.004, 0.001
            )
        )
        == []
    )


def test_sampling_is_uniform_within_each_language(spark, folder, exact):
    points = exact(
        f"""SELECT DISTINCT * EXCLUDE (series_size) FROM ({duckdb_sql.LANGUAGE_SERIES})
                       WHERE vote_average IS NOT NULL AND success_impact IS NOT NULL"""
    )
    sample = rows(films.sampled_series(spark, folder))
    assert len(set(sample)) == len(sample) and {row[:4] for row in sample} <= set(
        points
    )
    for language, size in Counter(point[0] for point in points).items():
        population, sampled = (
            [row for row in source if row[0] == language] for source in (points, sample)
        )
        assert [row[4] for row in sampled] == [size] * min(size, 100)
        for axis in (1, 2):
            for threshold in {row[axis] for row in sampled}:
                cdfs = [
                    sum(row[axis] < threshold for row in source) / len(source)
                    for source in (population, sampled)
                ]
                assert cdfs[0] == pytest.approx(cdfs[1], abs=0.25)


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).withColumn("g", F.col("id") % 2)
    sample = to_multiset(sketches.sample_per_group(df, ["g"], 10, seed=1))
    assert sample == to_multiset(
        sketches.sample_per_group(df.repartition(7), ["g"], 10, seed=1)
    )
    assert sample != to_multiset(sketches.sample_per_group(df, ["g"], 10, seed=2))
