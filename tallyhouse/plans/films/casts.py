"""Analysis of the serialized list columns: cast records, character counts, and data quality profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.records import decode_field, decode_records
from tallyhouse.operators.aggregates import aggregate_rows, total
from tallyhouse.operators.columns import drop_zero, explode_delimited
from tallyhouse.operators.ranking import top_k_rows
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.operators.sketches import estimate_frequent
from tallyhouse.operators.skew import join_large_lookup
from tallyhouse.plans.films.preparation import FilmTables

CAST_FIELDS = "character string, id bigint, name string, credited boolean, photo string"
MOVIE_LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)
CREDIT_LIST_COLUMNS = ("cast_list", "crew_list")


def parse_cast_records(credits: DataFrame) -> DataFrame:
    """Explode ``cast_list`` into one typed row per record, with its list position. Malformed values yield no rows."""
    record = F.posexplode(decode_records("cast_list", CAST_FIELDS)).alias(
        "pos", "record"
    )
    records = ensure_min_parallelism(credits).select("movie_id", record)
    return records.select("movie_id", "pos", "record.*").withColumnsRenamed(
        {"character": "character_name", "id": "performer_id", "name": "performer_name"}
    )


def top_titles_by_cast_size(cleaned: FilmTables, k: int = 10) -> DataFrame:
    """Return the ``k`` titles with the most comma-separated tokens in their cleaned cast text.

    Counts are summed across films that share a title, and a character name containing a comma counts as two.
    """
    n_tokens = F.array_size(F.split("cast_list", ","))
    counts_by_id = cleaned.credits.groupBy("movie_id").agg(
        F.sum(n_tokens).alias("n_characters")
    )
    titles = drop_zero(cleaned.movies, "budget").select("movie_id", "title")
    films = join_large_lookup(titles, counts_by_id, "movie_id").dropna()
    counts_by_title = films.groupBy("title").agg(
        F.sum("n_characters").alias("n_characters")
    )
    return top_k_rows(counts_by_title, [F.desc("n_characters"), "title"], k)


def top_tokens(cleaned: FilmTables, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent tokens in the cleaned cast text, each with its count of distinct film ids."""
    cast_texts = cleaned.weighted_credits().select(
        "movie_id", "n_films", F.col("cast_list").alias("token")
    )
    tokens = explode_delimited(cast_texts, "token").where(F.col("token").isNotNull())
    counts = [
        F.sum("n_films").alias("n_occurrences"),
        F.count_distinct("movie_id").alias("n_movies"),
    ]
    return top_k_rows(
        tokens.groupBy("token").agg(*counts), [F.desc("n_occurrences"), "token"], k
    )


def estimate_frequent_characters(
    credits: DataFrame, min_share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Estimate which character names make up at least ``min_share`` of all occurrences, without counting every name."""
    names = ensure_min_parallelism(credits).select(
        F.explode(decode_field("cast_list", "character")).alias("character_name")
    )
    return estimate_frequent(names, "character_name", min_share, error)


def profile_list_columns(tables: FilmTables) -> DataFrame:
    """Count the null, malformed, empty and non-empty values and the total records in each serialized list column."""
    movies_profile = _profile_table_list_columns(
        tables.movies, "movies", MOVIE_LIST_COLUMNS
    )
    return movies_profile.unionByName(
        _profile_table_list_columns(tables.credits, "credits", CREDIT_LIST_COLUMNS)
    )


def _profile_table_list_columns(
    df: DataFrame, table: str, col_names: Sequence[str]
) -> DataFrame:
    with_sizes = ensure_min_parallelism(df).withColumns(
        {
            f"n_{name}": F.array_size(decode_records(name, "id bigint"))
            for name in col_names
        }
    )
    counts = [
        {
            "column_path": f"{table}.{name}",
            "n_null": F.count("*") - F.count(name),
            "n_unreadable": F.count(name) - F.count(f"n_{name}"),
            "n_empty": F.count_if(F.col(f"n_{name}") == 0),
            "n_filled": F.count_if(F.col(f"n_{name}") > 0),
            "n_records": total(f"n_{name}"),
        }
        for name in col_names
    ]
    return aggregate_rows(with_sizes, counts)
