"""Batch jobs that read the film CSV exports and publish output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.films import casts, charts
from tallyhouse.plans.films.preparation import FilmTables, finalize_films
from tallyhouse.plans.films.stored import store_films
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tallyhouse.sources.store import Snapshot, TableStore


def read_exports(
    spark: SparkSession, movies_csv: str, credits_csv: str, split: bool = True
) -> FilmTables:
    """Read the two CSV exports with their declared schemas. ``split`` is passed to ``read_csv``."""
    paths = {"movies": movies_csv, "credits": credits_csv}
    return FilmTables(
        *[
            read_csv(spark, path, TABLE_SCHEMAS[name], split)
            for name, path in paths.items()
        ]
    )


def join_exports(
    spark: SparkSession,
    movies_csv: str,
    credits_csv: str,
    output: str,
    split: bool = True,
) -> DataFrame:
    """Join the exports on their common columns, publish the result as the CSV table ``joined`` and read it back."""
    joined = read_exports(spark, movies_csv, credits_csv, split).joined()
    return (
        TableStore(spark, output)
        .publish({"joined": joined}, formats={"joined": "csv"})
        .read("joined")
    )


@scratch_scope()
def store_exports(
    spark: SparkSession,
    movies_csv: str,
    credits_csv: str,
    store: str,
    split: bool = True,
) -> FilmTables:
    """Parse the CSV exports once and write them to a table store, bucketed by id, for use by any film query."""
    exports = read_exports(spark, movies_csv, credits_csv, split)
    parsed = run_concurrently(
        spark,
        [partial(materialize, exports.movies), partial(materialize, exports.credits)],
    )
    return store_films(FilmTables(*parsed), store)


@scratch_scope()
def run_film_job(
    spark: SparkSession,
    movies_csv: str,
    credits_csv: str,
    output: str,
    split: bool = True,
) -> Snapshot:
    """Publish the joined exports, the final film table, the ten largest casts and three chart datasets.

    The six tables are replaced in one atomic commit, so a failed run leaves the previous output intact. The CSV
    files are parsed and bucketed once and the casts are decoded once; every output reads only the columns it needs.
    """
    raw = store_exports(
        spark, movies_csv, credits_csv, create_scratch_folder(spark, "exports"), split
    )
    clean_credits, genres, countries = run_concurrently(
        spark,
        [
            partial(materialize, raw.with_clean_cast().credits),
            partial(charts.genre_share, raw),
            partial(charts.country_counts, raw),
        ],
    )
    cleaned = FilmTables(raw.movies, clean_credits)
    outputs = {
        "joined": raw.joined(),
        "films": finalize_films(cleaned),
        "top_cast": casts.top_titles_by_cast_size(cleaned),
        "genre_share": genres,
        "country_counts": countries,
        "language_series": charts.language_series(raw),
    }
    return TableStore(spark, output).publish(outputs, formats={"joined": "csv"})
