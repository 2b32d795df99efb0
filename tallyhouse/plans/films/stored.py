"""Store the movies and credits exports bucketed by ``movie_id``, so downstream jobs join them without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import natural_join, union_all
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.layouts import BucketLayout
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore

_EXPORTS = ("movies", "credits")


@dataclass(frozen=True)
class StoredFilms(FilmTables):
    """The exports split into two subsets with disjoint ids: ``bucketed``, and ``crowded`` for the few skewed ids."""

    bucketed: FilmTables
    crowded: FilmTables

    @classmethod
    def of(cls, bucketed: FilmTables, skewed: FilmTables) -> StoredFilms:
        """Union the bucketed and skewed subsets into one pair of exports."""
        return cls(
            bucketed.movies.union(skewed.movies),
            bucketed.credits.union(skewed.credits),
            bucketed,
            skewed,
        )

    def joined(self) -> DataFrame:
        return self.bucketed.joined().union(
            natural_join(self.crowded.credits, self.crowded.movies, tiled=True)
        )

    def weighted_movies(self) -> DataFrame:
        return self.bucketed.weighted_movies().union(self.crowded.weighted_movies())

    def weighted_credits(self) -> DataFrame:
        return self.bucketed.weighted_credits().union(self.crowded.weighted_credits())

    def with_clean_cast(self) -> StoredFilms:
        return self.of(self.bucketed.with_clean_cast(), self.crowded.with_clean_cast())


@scratch_scope()
def store_films(
    tables: FilmTables, folder: str, n_buckets: int | None = None
) -> FilmTables:
    """Overwrite the exports in a store in one commit and return the stored tables. Each input is read several times.

    Defaults to one bucket per shuffle partition. An id with more rows than the average bucket would make its bucket
    a straggler task in every job. These skewed ids are stored separately, unbucketed, and use a tiled join.
    """
    spark = tables.movies.sparkSession
    exports = dict(zip(_EXPORTS, (tables.movies, tables.credits)))
    bucket_layout = BucketLayout(
        "movie_id", n_buckets or get_shuffle_partitions(tables.movies)
    )
    skewed_ids = materialize(
        union_all(
            _find_skewed_ids(df, bucket_layout.n_buckets) for df in exports.values()
        )
    )
    join_types = {"bucketed": "left_anti"} | (
        {} if skewed_ids.isEmpty() else {"crowded": "left_semi"}
    )
    with TableStore(spark, folder).transaction() as txn:
        for name, df in exports.items():
            txn.create(
                f"bucketed_{name}", df.schema, replace=True, layout=bucket_layout
            )
            txn.create(f"crowded_{name}", df.schema, replace=True)
        writes = [
            partial(
                txn.append,
                f"{subset}_{name}",
                df.join(F.broadcast(skewed_ids), "movie_id", how),
            )
            for name, df in exports.items()
            for subset, how in join_types.items()
        ]
        run_concurrently(spark, writes)
    return open_films(spark, folder)


def open_films(spark: SparkSession, folder: str) -> FilmTables:
    """Read both exports from a store written by ``store_films`` or from a folder of plain Parquet tables."""
    snapshot = TableStore(spark, folder).snapshot()
    if "bucketed_movies" not in snapshot:
        return FilmTables.from_parquet(spark, folder)
    bucketed, skewed = (
        [snapshot.read(f"{subset}_{name}") for name in _EXPORTS]
        for subset in ("bucketed", "crowded")
    )
    return StoredFilms.of(FilmTables(*bucketed, co_located=True), FilmTables(*skewed))


def open_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read only ``movies`` or ``credits`` from a store or Parquet folder. The other Parquet table need not exist."""
    is_store = "bucketed_movies" in TableStore(spark, folder).snapshot()
    return (
        getattr(open_films(spark, folder), name)
        if is_store
        else read_table(spark, folder, name)
    )


def _find_skewed_ids(df: DataFrame, n_buckets: int) -> DataFrame:
    """Return duplicate ids with more rows than the average bucket. There are always fewer than ``n_buckets``."""
    avg_size = df.agg(F.count("*") / n_buckets).scalar()
    return (
        df.groupBy("movie_id")
        .count()
        .where(F.col("count") > F.greatest(avg_size, F.lit(1)))
        .select("movie_id")
    )
