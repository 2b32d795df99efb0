"""Test the film jobs on handcrafted rows and end to end, from CSV input to published tables."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq

from tallyhouse.plans.films import casts, charts, duckdb_sql, preparation
from tallyhouse.plans.films.batch import run_film_job
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.csv_files import write_csv
from tests.messy import write_tables
from tests.support import assert_matches_sql, to_multiset, make_df, rows


def films(*movies: dict, casts: tuple[str, ...] = ()) -> FilmTables:
    movie_rows = [
        {"movie_id": movie_id, "budget": 1.0, **movie}
        for movie_id, movie in enumerate(movies)
    ]
    credit_rows = [
        (movie_id, casts[movie_id] if casts else "[]", "[]")
        for movie_id in range(len(movies))
    ]
    return FilmTables(make_df("movies", movie_rows), make_df("credits", credit_rows))


def test_popularity_is_min_max_scaled_after_filtering_and_truncated():
    tables = films(
        {"popularity": 1.0},
        {"popularity": 3.0, "budget": None},
        {"popularity": 4.0},
        {"popularity": float("nan")},
        {"popularity": 50.0, "budget": 0.0},
        {"popularity": 60.0, "movie_id": 99},
    )
    assert dict(
        rows(preparation.prepare_films(tables).select("movie_id", "popularity"))
    ) == {0: 0, 1: 66, 2: 100, 3: None}


def test_ranks_films_by_descending_release_date_with_ties():
    dates = ["unknown", "03/04/2015", "25/04/2015", "2015-03-04", None, "1999-12-31"]
    ranked_df = preparation.rank_by_release_date(
        films(*[{"release_date": text} for text in dates])
    )
    assert [
        (rank, formatted_date) for rank, _, _, formatted_date in rows(ranked_df)
    ] == [
        (1, "25/04/2015"),
        (2, "04/03/2015"),
        (2, "04/03/2015"),
        (4, "31/12/1999"),
        (5, None),
        (5, None),
    ]


def test_cast_size_counts_comma_separated_entries_and_sums_by_title():
    titles = [
        {"title": title} for title in ("Twice", "Twice", "Empty", "Unreadable", None)
    ]
    raw_casts = (
        "[{'character': 'Guard, Tall'}]",
        "[{'character': 'Cook'}]",
        "[]",
        "[{",
        "[]",
    )
    assert rows(
        casts.top_titles_by_cast_size(films(*titles, casts=raw_casts).with_clean_cast())
    ) == [(1, "Twice", 3), (2, "Empty", 1)]


def test_country_counts_avoid_join_explosion_on_duplicate_ids(spark):
    duplicate_ids_df = spark.range(100_000).selectExpr("0L AS movie_id")
    film = films({"production_countries": "[{'name': 'Korea, South'}]"})
    tables = FilmTables(
        film.movies.join(duplicate_ids_df, "movie_id"),
        film.credits.join(duplicate_ids_df, "movie_id"),
    )
    assert rows(charts.country_counts(tables)) == [(1, "Korea, South", 100_000**2)]


def test_nan_revenue_is_treated_as_missing():
    movie = dict(
        genres="[{'name': 'Farce'}]",
        release_date="2015-01-01",
        original_language="en",
        vote_average=5.0,
    )
    tables = films(movie | {"revenue": float("nan")}, movie | {"revenue": 3.0})
    assert rows(charts.top_films_by_genre_year(tables)) == [("Farce", 2015, 1, 2.0, 1)]
    assert to_multiset(charts.language_series(tables)) == to_multiset(
        [("en", 0, 5.0, None, 2), ("en", 1, 5.0, 2.0, 2)]
    )


def test_film_job_is_idempotent(spark, tmp_path):
    folder = write_tables(tmp_path, seed=2)
    csv_paths = [f"{folder}/{name}.csv" for name in ("movies", "credits")]
    for name, path in zip(("movies", "credits"), csv_paths):
        write_csv(read_table(spark, folder, name), path)
    run_film_job(spark, *csv_paths, f"{folder}/out")
    published = run_film_job(spark, *csv_paths, f"{folder}/out")

    reference_queries = {
        "joined": duckdb_sql.CREDITED_MOVIES,
        "films": duckdb_sql.FINISHED_FILMS,
        "top_cast": duckdb_sql.LARGEST_CASTS,
        "genre_share": duckdb_sql.GENRE_SHARE,
        "country_counts": duckdb_sql.COUNTRY_COUNTS,
        "language_series": duckdb_sql.LANGUAGE_SERIES,
    }
    for name, sql in reference_queries.items():
        assert assert_matches_sql(published.read(name), sql, folder) > 0
    date_strings = pq.read_table(published.paths("films")[0])[
        "release_date"
    ].to_pylist()
    dates = [
        datetime.strptime(text, "%d/%m/%Y") if text else datetime.min
        for text in date_strings
    ]
    assert dates == sorted(dates, reverse=True)
