"""Collection jobs that run on the call log in a folder of Parquet tables. All writes go to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.indicators import reads, revisions
from tallyhouse.plans.indicators.calls import (
    filter_calls_by_verb,
    get_first_imports,
    build_headers_with_ids,
    observations,
    get_requested_collections,
    validate_calls,
)
from tallyhouse.plans.indicators.replay import replay_calls
from tallyhouse.plans.indicators.shapes import profile_response_schemas
from tallyhouse.plans.indicators.store import CollectionStore
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore


def import_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all responses into an empty store, and return the status of each import call."""
    return _create_empty_store(spark).import_calls(_read_calls(spark, data_dir))


def paged_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the paginated series into an empty store, and return the stored entries."""
    store = _create_empty_store(spark)
    store.import_pages(read_table(spark, data_dir, "indicator_pages"))
    header_columns = "id", "indicator_code", "indicator_value", "fetch_id"
    return store.observations(*header_columns).select(
        *header_columns, "page", "pos", "country", "year", "value"
    )


def stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every collection's non-empty observations to a table, and return that table."""
    entries = observations(
        get_first_imports(_read_calls(spark, data_dir)).drop("called_at", "call_id")
    )
    return (
        TableStore(spark, create_scratch_folder(spark, "entries"))
        .publish({"entries": entries})
        .read("entries")
    )


def collection_listing(
    spark: SparkSession, data_dir: str, order: str = "-creation_time,+indicator"
) -> DataFrame:
    """List all collections, newest first by default."""
    return reads.list_collections(
        build_headers_with_ids(_read_calls(spark, data_dir)), order
    )


def fetched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each collection requested by a ``get`` call as a JSON document, and return the documents' entries."""
    requested = get_requested_collections(_read_calls(spark, data_dir), "get")
    return reads.explode_documents(
        reads.export_documents(requested, create_scratch_folder(spark, "documents"))
    )


def delete_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all imports, then all deletes, and return each delete call's status and number of entries removed."""
    calls = _read_calls(spark, data_dir)
    store = _create_empty_store(spark)
    store.import_calls(calls)
    return store.delete_calls(calls)


def value_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all point lookups."""
    calls = _read_calls(spark, data_dir)
    requests = filter_calls_by_verb(
        calls, "value", "indicator_code", "country", "obs_year"
    )
    return reads.lookup_values(
        observations(get_requested_collections(calls, "value")), requests
    )


def rank_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all ``rank`` calls."""
    calls = _read_calls(spark, data_dir)
    requests = filter_calls_by_verb(
        calls, "rank", "indicator_code", "obs_year", "top_spec"
    )
    return reads.rank_years(observations(get_first_imports(calls)), requests)


def replayed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full log in chronological order, and return the status of each call."""
    return replay_calls(_read_calls(spark, data_dir), _create_empty_store(spark))


def refused_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the calls, and return the rejected ones with their invalid argument."""
    snapshot = validate_calls(
        _read_calls(spark, data_dir), create_scratch_folder(spark, "screened")
    )
    return snapshot.read("refused").select("call_id", "verb", "argument", "given")


def year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observations to one row per indicator and country, with one column per year."""
    return reads.pivot_by_year(
        observations(get_first_imports(_read_calls(spark, data_dir)))
    )


def yearly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries with the highest and lowest values per indicator and year."""
    return reads.find_yearly_extremes(
        observations(get_first_imports(_read_calls(spark, data_dir)))
    )


def pending_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the provider has revised, added or withdrawn since the collection was stored."""
    return revisions.find_pending_revisions(_read_calls(spark, data_dir))


def provider_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the provider's header and record schemas, with how often and when each was seen."""
    return profile_response_schemas(_read_calls(spark, data_dir))


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_calls")


def _create_empty_store(spark: SparkSession) -> CollectionStore:
    return CollectionStore.open(spark, create_scratch_folder(spark, "collections"))
