"""Exploratory queries on the raw film exports, each demonstrating one operator on a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_day_first, parse_date
from tallyhouse.functions.numeric import nan_to_null
from tallyhouse.functions.records import (
    decode_field,
    decode_records,
    first_record_field,
    concat_sorted_field,
)
from tallyhouse.operators import aggregates, columns, numbering, ranking
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.plans.films.preparation import SELECTED_COLUMNS
from tallyhouse.plans.films.stored import open_export, open_films


def analysis_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the analysis columns that exist in the movies table."""
    return columns.keep_columns(
        open_export(spark, data_dir, "movies"), SELECTED_COLUMNS
    )


def keyed_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie ids and release dates, with the title as the first column."""
    return columns.move_key_first(
        _read_movies(spark, data_dir, "release_date", "title"), "title"
    )


def budgeted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out movies with a budget of 0. Null budgets are kept."""
    return columns.drop_zero(_read_movies(spark, data_dir, "title", "budget"), "budget")


def returns_on_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's profit as a multiple of its budget."""
    amounts = _read_movies(spark, data_dir, "budget", "revenue")
    return columns.with_relative_change(amounts, "revenue", "budget", "success_impact")


def scaled_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each movie's popularity to the range 0 to 100."""
    return columns.minmax_scale(
        _read_movies(spark, data_dir, "popularity"), "popularity"
    )


def whole_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each movie's raw popularity to a ``smallint``, returning null on overflow."""
    return _read_movies(spark, data_dir, F.col("popularity").try_cast("smallint"))


def credited_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two exports on their common columns."""
    return open_films(spark, data_dir).joined()


def ids_without_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids that appear in credits but not in movies."""
    return (
        open_export(spark, data_dir, "credits")
        .select("movie_id")
        .subtract(_read_movies(spark, data_dir).distinct())
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per original language."""
    return aggregates.value_counts(
        open_export(spark, data_dir, "movies"), "original_language"
    )


def language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of movies in each original language."""
    return aggregates.value_shares(
        open_export(spark, data_dir, "movies"), "original_language"
    )


def runtime_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating versus runtime, as one scatter series per original language."""
    points = _read_movies(
        spark, data_dir, "original_language", "runtime", "vote_average"
    )
    return aggregates.with_series_size(points, "original_language")


def movies_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort movies by revenue descending, with nulls last."""
    movies = _read_movies(
        spark, data_dir, "title", nan_to_null("revenue").alias("revenue")
    )
    return numbering.sort_balanced(movies, F.desc_nulls_last("revenue"), "movie_id")


def sorted_movies(
    spark: SparkSession, data_dir: str, order: str = "-vote_count,+title"
) -> DataFrame:
    """Assign row numbers to movies according to the sort spec ``order``."""
    keys = ("title", "vote_count")
    return ranking.sort_by_spec(
        _read_movies(spark, data_dir, *keys), order, keys, tie_break="movie_id"
    )


def runtime_extremes(
    spark: SparkSession, data_dir: str, spec: str = "-25"
) -> DataFrame:
    """Return the N longest movies for a positive ``spec`` (``10``), or the N shortest for a negative one (``-25``)."""
    movies = _read_movies(spark, data_dir, nan_to_null("runtime").alias("runtime"))
    return ranking.top_or_bottom_n(movies, "runtime", spec, source_order=["movie_id"])


def busiest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently listed production companies."""
    companies = _read_movies(
        spark,
        data_dir,
        F.explode(decode_field("production_companies", "name")).alias("company"),
    )
    return ranking.top_k_frequent_values(companies, "company", 10)


def crew_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``crew_list`` into one typed row per crew record."""
    records = decode_records(
        "crew_list", "id bigint, name string, dept string, job string"
    )
    return ensure_min_parallelism(open_export(spark, data_dir, "credits")).select(
        "movie_id", F.inline(records)
    )


def company_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's production companies as a sorted, comma-separated string."""
    companies = concat_sorted_field(
        decode_records("production_companies", "name string"), "name"
    )
    return _read_movies(spark, data_dir, companies.alias("companies"))


def title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title into one row per space-separated word."""
    return columns.explode_delimited(
        _read_movies(spark, data_dir, F.col("title").alias("word")), "word", " "
    )


def lead_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's first production country."""
    country = first_record_field(
        decode_records("production_countries", "name string"), "name"
    )
    return _read_movies(spark, data_dir, country.alias("country"))


def release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release date as the raw string, a parsed date, and a day/month/year string."""
    parsed = _read_movies(
        spark, data_dir, "release_date", parse_date("release_date").alias("released")
    )
    return parsed.withColumn("printed", format_day_first("released"))


def _read_movies(
    spark: SparkSession, data_dir: str, *selected: Column | str
) -> DataFrame:
    return open_export(spark, data_dir, "movies").select("movie_id", *selected)
