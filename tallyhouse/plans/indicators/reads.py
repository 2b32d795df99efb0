"""Read operations on collections. Each function handles any number of requests in one batch.

A collection is a single series by country and year, so a group or window partition over one collection stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp
from tallyhouse.functions.specs import parse_top_spec_column
from tallyhouse.operators.joins import lookup_first
from tallyhouse.operators.ranking import sort_by_spec
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.indicators.calls import SORT_KEYS
from tallyhouse.plans.indicators.responses import YEARS
from tallyhouse.sources.store import TableStore


def collection_uri(collection_id: Column) -> Column:
    """Return a collection's URI, or null if the id is null."""
    return F.concat(F.lit("/collections/"), collection_id.cast("string"))


def list_collections(headers: DataFrame, sort_spec: str | None = None) -> DataFrame:
    """List collections ordered by a sort spec such as ``-creation_time,+indicator``, breaking ties by id.

    Raises ``ValueError`` for an unknown key, an invalid direction prefix or an empty token.
    """
    listing = headers.select(
        collection_uri(F.col("id")).alias("uri"),
        "id",
        format_iso_timestamp("called_at").alias("creation_time"),
        F.col("indicator_code").alias("indicator"),
    )
    return sort_by_spec(listing, sort_spec, SORT_KEYS, tie_break="id")


def as_documents(collections: DataFrame) -> DataFrame:
    """Convert collections to the nested output schema, with the entries in source order."""

    def format_entry(entry: Column) -> Column:
        return F.struct(
            entry["country"].alias("country"),
            entry["year"].alias("date"),
            entry["value"].alias("value"),
        )

    return collections.select(
        "id",
        F.col("indicator_code").alias("indicator"),
        "indicator_value",
        format_iso_timestamp("called_at").alias("creation_time"),
        F.transform("entries", format_entry).alias("entries"),
    )


def export_documents(collections: DataFrame, output_dir: str) -> DataFrame:
    """Publish one JSON document per collection to the ``documents`` table, and read that table back."""
    store = TableStore(collections.sparkSession, output_dir)
    return store.publish(
        {"documents": as_documents(collections)}, formats={"documents": "json"}
    ).read("documents")


def explode_documents(documents: DataFrame) -> DataFrame:
    """Explode documents to one row per entry, numbered from 1. A document with no entries yields one row numbered 0."""
    header_columns = [name for name in documents.columns if name != "entries"]
    return documents.select(
        *header_columns, F.posexplode_outer("entries").alias("pos", "entry")
    ).select(
        *header_columns,
        F.coalesce(F.col("pos") + 1, F.lit(0)).alias("entry_no"),
        "entry.country",
        F.col("entry.date").alias("year"),
        "entry.value",
    )


def lookup_values(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first matching entry for each request (``call_id``, ``indicator_code``, ``country``, ``obs_year``)."""
    join_keys = ["indicator_code", "country", "year"]
    lookups = requests.withColumnRenamed("obs_year", "year").select(
        "call_id", *join_keys
    )
    matches = lookup_first(
        observations.select(*join_keys, "id", "pos", "value"),
        lookups,
        join_keys,
        order_by="pos",
    )
    return matches.select(
        "call_id",
        "id",
        F.col("indicator_code").alias("indicator"),
        "country",
        "year",
        "value",
    )


def rank_years(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Rank one year's entries for each request (``call_id``, ``indicator_code``, ``obs_year``, ``top_spec``)."""
    by_year = collect_entries_by_year(observations, "indicator_code", "indicator_value")
    rank_requests = requests.select("call_id", "indicator_code", "obs_year", "top_spec")
    joined = join_skewed(
        rank_requests,
        by_year,
        ["indicator_code", "obs_year"],
        "call_id",
        size=F.size("as_given"),
    )
    return joined.select(
        "*", F.posexplode(select_ranked_entries()).alias("place", "entry")
    ).select(
        "call_id",
        (F.col("place") + 1).alias("position"),
        F.col("indicator_code").alias("indicator"),
        "indicator_value",
        "entry.country",
        "entry.value",
    )


def collect_entries_by_year(entries: DataFrame, *collection_keys: str) -> DataFrame:
    """Collect entries into one array per collection and ``obs_year``, in source order."""
    ordered_entries = F.sort_array(
        F.collect_list(F.struct("pos", "country", "year", "value"))
    ).alias("as_given")
    return entries.groupBy(*collection_keys, F.col("year").alias("obs_year")).agg(
        ordered_entries
    )


def select_ranked_entries() -> Column:
    """Return the entries that ``top_spec`` selects from a ``collect_entries_by_year`` row, or null for an invalid spec.

    Without a spec, all entries are returned in source order. ``N`` or ``+N`` selects the N largest and ``-N`` the N
    smallest, with ties broken by source order.
    """
    n = parse_top_spec_column("top_spec")

    def take_top_n(sign: int) -> Column:
        keyed = F.transform(
            "as_given",
            lambda entry: F.struct(-sign * entry["value"], entry.alias("entry")),
        )
        return F.slice(F.sort_array(keyed)["entry"], 1, sign * n)

    return (
        F.when(n == 0, F.col("as_given"))
        .when(n > 0, take_top_n(1))
        .when(n < 0, take_top_n(-1))
    )


def pivot_by_year(observations: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Pivot to one row per indicator and country, with each year's first value in a column such as ``y2014``."""
    names = {year: f"y{year}" for year in range(years[0], years[1] + 1)}
    aggs = [
        F.min_by("value", F.when(F.col("year") == year, F.col("pos"))).alias(name)
        for year, name in names.items()
    ]
    pivoted = (
        observations.where(F.col("country").isNotNull())
        .groupBy("indicator_code", "country")
        .agg(*aggs)
    )
    return pivoted.withColumn(
        "n_years", sum(F.col(name).isNotNull().cast("int") for name in names.values())
    )


def find_yearly_extremes(observations: DataFrame) -> DataFrame:
    """Return the highest (side ``top``) and lowest (``bottom``) entries per indicator and year, including ties."""
    window = Window.partitionBy("indicator_code", "year")
    sides = F.array(
        F.when(F.col("value") == F.max("value").over(window), "top"),
        F.when(F.col("value") == F.min("value").over(window), "bottom"),
    )
    return (
        observations.withColumns(
            {"sides": sides, "n_entries": F.count("*").over(window)}
        )
        .select(
            "indicator_code",
            "year",
            F.explode("sides").alias("side"),
            "pos",
            "country",
            "value",
            "n_entries",
        )
        .where(F.col("side").isNotNull())
    )
