"""Transformations that build the cleaned film table from the two raw exports.

A *film* is a ``movies`` row joined to a ``credits`` row on ``movie_id``, excluding rows with a budget of 0, which
means that none was reported. Either export may contain duplicate ids, in which case every matching pair counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DATE_FORMATS, format_day_first, parse_date
from tallyhouse.functions.records import decode_records, concat_sorted_field
from tallyhouse.operators.columns import (
    drop_zero,
    keep_columns,
    minmax_scale,
    move_key_first,
    with_relative_change,
)
from tallyhouse.operators.joins import natural_join
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.numbering import sort_balanced, with_exclusive_prefix_sum
from tallyhouse.operators.profile import summarize
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.operators.skew import join_large_lookup
from tallyhouse.sources.catalog import read_table

# The columns used in the analysis.
SELECTED_COLUMNS = (
    "movie_id",
    "cast_list",
    "crew_list",
    "title",
    "popularity",
    "budget",
    "revenue",
    "genres",
    "original_language",
    "production_companies",
    "production_countries",
    "release_date",
    "runtime",
    "spoken_languages",
    "vote_average",
    "vote_count",
)


@dataclass(frozen=True)
class FilmTables:
    """The movies and credits exports, with the film views derived from them.

    ``co_located`` means that both are bucketed identically by id, so salting and repartitioning are skipped.
    """

    movies: DataFrame
    credits: DataFrame
    co_located: bool = field(default=False, kw_only=True)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> FilmTables:
        """Read the exports from a directory of Parquet tables."""
        return cls(
            read_table(spark, data_dir, "movies"),
            read_table(spark, data_dir, "credits"),
        )

    def joined(self) -> DataFrame:
        """Return the natural join of credits and movies, with all columns and no cleaning."""
        return natural_join(self.credits, self.movies)

    def films(self) -> DataFrame:
        """Return one row per film, with ``success_impact``, its profit as a multiple of its budget."""
        return _prepare_budgeted_films(self.joined())

    def weighted_movies(self) -> DataFrame:
        """Return each ``movies`` row that is part of a film once, weighted by ``n_films``, its number of join matches.

        Weighted totals over this DataFrame equal the totals over ``films()`` but avoid the join fan-out: an id that
        appears m and n times in the two exports costs m + n rows instead of m * n.
        """
        return self._with_matches(_prepare_budgeted_films(self.movies), self.credits)

    def weighted_credits(self) -> DataFrame:
        """Return each ``credits`` row that is part of a film once, weighted by ``n_films``."""
        return self._with_matches(self.credits, _prepare_budgeted_films(self.movies))

    def with_clean_cast(self) -> FilmTables:
        """Replace ``cast_list`` with its sorted, comma-separated character names. Malformed values become null.

        Running this before the join decodes each value only once and reduces the shuffle size.
        """
        characters = concat_sorted_field(
            decode_records("cast_list", "character string"), "character"
        )
        credits = (
            self.credits if self.co_located else ensure_min_parallelism(self.credits)
        )
        return replace(self, credits=credits.withColumn("cast_list", characters))

    def _with_matches(self, left: DataFrame, right: DataFrame) -> DataFrame:
        counts = right.groupBy("movie_id").agg(F.count("*").alias("n_films"))
        return (
            left.join(counts, "movie_id")
            if self.co_located
            else join_large_lookup(left, counts, "movie_id")
        )


def prepare_films(tables: FilmTables) -> DataFrame:
    """Return the films with popularity min-max scaled to an integer from 0 to 100, using the films' own range."""
    scaled = minmax_scale(tables.films(), "popularity", over=tables.weighted_movies())
    return scaled.withColumn("popularity", F.col("popularity").cast("smallint"))


def finalize_films(
    tables: FilmTables, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Sort the prepared films by release date descending, nulls last, and format the date as day/month/year."""
    parsed = prepare_films(tables).withColumn(
        "release_date", parse_date("release_date", formats)
    )
    sorted_films = sort_balanced(parsed, F.desc_nulls_last("release_date"), "movie_id")
    return sorted_films.withColumn("release_date", format_day_first("release_date"))


def rank_by_release_date(
    tables: FilmTables, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Rank films by release date descending. A film's rank is one plus the number of films with a later date.

    Ranks come from a prefix sum of the film counts per date, which avoids a window over the full film table.
    """
    # Wrap the date in a struct to make the join null-safe.
    date_key = F.struct(parse_date("release_date", formats).alias("released")).alias(
        "day"
    )
    daily_counts = (
        tables.weighted_movies()
        .groupBy(date_key)
        .agg(F.sum("n_films").alias("n_films"))
    )
    rank_offsets = with_exclusive_prefix_sum(
        daily_counts, [F.desc("day")], F.col("n_films"), "n_later"
    )
    ranked = join_lookup(
        tables.films().select("movie_id", "title", date_key), rank_offsets, "day"
    )
    rank = (F.col("n_later") + 1).alias("release_rank")
    release_date = format_day_first(F.col("day.released")).alias("release_date")
    return sort_balanced(ranked, "n_later", "movie_id").select(
        rank, "movie_id", "title", release_date
    )


def summarize_measures(tables: FilmTables) -> DataFrame:
    """Compute the count, min, max and mean of the films' budget, success and scaled popularity."""
    scaled = minmax_scale(tables.weighted_movies(), "popularity")
    return summarize(
        scaled, ["budget", "success_impact", "popularity"], weight="n_films"
    )


def _prepare_budgeted_films(df: DataFrame) -> DataFrame:
    budgeted_films = drop_zero(keep_columns(df, SELECTED_COLUMNS), "budget")
    return move_key_first(
        with_relative_change(budgeted_films, "revenue", "budget", "success_impact"),
        "movie_id",
    )
