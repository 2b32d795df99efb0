"""Film analysis queries that run on a folder of Parquet tables or a store of bucketed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import natural_join, union_all
from tallyhouse.plans.films import casts, charts, preparation
from tallyhouse.plans.films.stored import open_export, open_films, store_films
from tallyhouse.sources.scratch import create_scratch_folder


def prepared_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films that have a budget, with their success metric and with popularity rescaled to 0-100."""
    return preparation.prepare_films(open_films(spark, data_dir))


def bucketed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both exports bucketed by id, and prepare the films from that store without shuffling either."""
    return preparation.prepare_films(
        store_films(
            open_films(spark, data_dir), create_scratch_folder(spark, "exports")
        )
    )


def finished_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared films with cleaned casts, newest first."""
    return preparation.finalize_films(open_films(spark, data_dir).with_clean_cast())


def clean_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's character names as a sorted, comma-separated string."""
    return (
        open_films(spark, data_dir)
        .with_clean_cast()
        .films()
        .select("movie_id", "title", "cast_list")
    )


def largest_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the largest casts."""
    return casts.top_titles_by_cast_size(open_films(spark, data_dir).with_clean_cast())


def films_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all films by release date, newest first."""
    return preparation.rank_by_release_date(open_films(spark, data_dir))


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for budget, success and rescaled popularity."""
    return preparation.summarize_measures(open_films(spark, data_dir))


def genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of all film-genre pairs."""
    return charts.genre_share(open_films(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per production country."""
    return charts.country_counts(open_films(spark, data_dir))


def language_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating vs. success series, labelled by original language."""
    return charts.language_series(open_films(spark, data_dir))


def spoken_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating vs. success series, labelled by first spoken language."""
    return charts.build_spoken_language_series(open_films(spark, data_dir))


def sampled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 100 points per original language."""
    return charts.sample_language_series(open_films(spark, data_dir))


def success_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate success quantiles per original language."""
    return charts.estimate_success_quantiles(open_films(spark, data_dir))


def genre_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most successful films per genre and year."""
    return charts.top_films_by_genre_year(open_films(spark, data_dir))


def cast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cast record in the credits into a typed row."""
    return casts.parse_cast_records(open_export(spark, data_dir, "credits"))


def top_character_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tokens in the cleaned casts."""
    return casts.top_tokens(open_films(spark, data_dir).with_clean_cast())


def frequent_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent character names using a sketch."""
    return casts.estimate_frequent_characters(open_export(spark, data_dir, "credits"))


def list_cell_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable values in each serialized list column."""
    return casts.profile_list_columns(open_films(spark, data_dir))


def title_and_date_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join budgets to vote counts on title and release date, with and without null-safe equality.

    This shows the extra and false matches from joining without ids. ``null_safe`` indicates which join produced a row.
    """
    movies = open_export(spark, data_dir, "movies")
    budgets = movies.select("movie_id", "title", "release_date", "budget")
    votes = movies.select("title", "release_date", "vote_count")
    return union_all(
        natural_join(budgets, votes, null_safe, tiled=True).select(
            F.lit(null_safe).alias("null_safe"), "*"
        )
        for null_safe in (False, True)
    )
