"""Datasets for the film charts: genres, countries, and success by language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.records import (
    decode_field,
    decode_records,
    first_record_field,
)
from tallyhouse.operators.aggregates import (
    with_series_size,
    value_counts,
    with_share_pct,
)
from tallyhouse.operators.columns import with_computed_once
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.ranking import argmax_rows
from tallyhouse.operators.sketches import estimate_quantiles, sample_per_group
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.sources.scratch import materialize

_POINT_COLUMNS = ("language", "movie_id", "vote_average", "success_impact")


def genre_share(tables: FilmTables) -> DataFrame:
    """Return each genre's count and percentage of all film-genre pairs, sorted by name, for a pie chart."""
    return with_share_pct(_count_names(tables, "genres", "genre"), "n_films").orderBy(
        "position"
    )


def country_counts(tables: FilmTables) -> DataFrame:
    """Count films per production country, sorted by name, for a bar chart. Co-productions count for each country."""
    return _count_names(tables, "production_countries", "country").orderBy("position")


def language_series(tables: FilmTables) -> DataFrame:
    """Return rating versus success for every film, as one scatter series per original language."""
    return with_series_size(_points(tables.films()), "language")


def build_spoken_language_series(tables: FilmTables) -> DataFrame:
    """Return rating versus success, as one series per first spoken language. Films without one are excluded."""
    language = first_record_field(
        decode_records("spoken_languages", "name string"), "name"
    )
    return with_series_size(
        materialize(
            tables.films().withColumn("language", language).select(*_POINT_COLUMNS)
        ),
        "language",
    )


def sample_language_series(
    tables: FilmTables, size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct, non-null points per language, with the count before sampling."""
    points = _points(tables.weighted_movies()).dropna().distinct()
    point_counts = points.groupBy("language").agg(F.count("*").alias("n_points"))
    return sample_per_group(points, ["language"], size, seed).join(
        point_counts, "language"
    )


def estimate_success_quantiles(
    tables: FilmTables, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate success quantiles per original language. Outliers with tiny budgets make the mean unreliable."""
    movies = (
        tables.weighted_movies()
        .withColumnRenamed("original_language", "language")
        .dropna(subset=["language"])
    )
    quantiles = estimate_quantiles(
        movies, ["language"], "success_impact", percentiles, weight="n_films"
    )
    return quantiles.withColumnRenamed("n_values", "n_films")


def top_films_by_genre_year(tables: FilmTables) -> DataFrame:
    """Return the most successful film ids per genre and release year, including ties, with each group's id count."""
    max_success_by_id = (
        with_computed_once(
            tables.weighted_movies(), "year", F.year(parse_date("release_date"))
        )
        .dropna(subset=["year", "success_impact"])
        .withColumn("genre", F.explode(decode_field("genres", "name")))
        .where(F.col("genre").isNotNull())
        .groupBy("genre", "year", "movie_id")
        .agg(F.max("success_impact").alias("success_impact"))
    )
    return argmax_rows(
        max_success_by_id,
        ["genre", "year"],
        "success_impact",
        F.count("*").alias("n_movies"),
    )


def _points(films: DataFrame) -> DataFrame:
    return films.withColumnRenamed("original_language", "language").select(
        *_POINT_COLUMNS
    )


def _count_names(tables: FilmTables, list_col: str, label_col: str) -> DataFrame:
    names = tables.weighted_movies().select(
        F.explode(decode_field(list_col, "name")).alias(label_col), "n_films"
    )
    numbered = with_row_number(
        value_counts(names, label_col, weight="n_films"), [label_col], "position"
    )
    return numbered.select(
        F.col("position").cast("int"), label_col, F.col("count").alias("n_films")
    )
