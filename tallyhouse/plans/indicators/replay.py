"""Replay a call log in time order using set-based operations.

Delete calls split an indicator code's history into sessions, each ending at a delete or at the end of the log. The
earliest successful import in a session creates a collection, which exists until the session ends. The state at any call
can therefore be derived from one running count and one aggregation, and neither needs all of a code's calls in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.merge import assign_ids
from tallyhouse.operators.numbering import with_exclusive_prefix_sum
from tallyhouse.plans.indicators.calls import (
    CALL_ORDER,
    explode_collection_entries,
    with_import_content,
    with_validation_error,
)
from tallyhouse.plans.indicators.store import CollectionStore
from tallyhouse.sources.scratch import materialize

OK = 200
CREATED = 201
BAD_REQUEST = 400
NOT_FOUND = 404

_SESSION_KEYS = ["indicator_code", "spell"]
_LOOKUP_KEYS = ["id", "verb", "obs_year", "country"]


def sessionize_calls(calls: DataFrame) -> DataFrame:
    """Add the session id ``spell`` to deduplicated calls. A code's calls share a session until a delete takes effect."""
    is_delete = (F.col("verb") == "delete").cast("int")
    return with_exclusive_prefix_sum(
        calls, ["indicator_code", *CALL_ORDER], is_delete, "spell"
    )


def build_collection_lifetimes(timeline: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per collection ever created: its session, creating call with ``extra_columns``, and ``deleted`` flag."""
    sessions = timeline.groupBy(*_SESSION_KEYS).agg(
        F.min(F.when(F.col("importable"), F.struct(*CALL_ORDER, *extra_columns))).alias(
            "creator"
        ),
        F.bool_or(F.col("verb") == "delete").alias("deleted"),
    )
    return sessions.where(F.col("creator").isNotNull()).select(
        *_SESSION_KEYS, "creator.*", "deleted"
    )


def replay_calls(calls: DataFrame, store: CollectionStore) -> DataFrame:
    """Return each call's point-in-time HTTP ``status`` and the ``id`` of the collection it resolved to.

    The replay starts from an empty state and overwrites ``store`` with the collections still active at the end.
    """
    parsed = materialize(
        with_import_content(with_validation_error(calls)).drop(
            "top_spec", "sort_spec", "given"
        )
    )
    timeline = sessionize_calls(parsed.drop("entries").distinct())
    collections = assign_ids(
        build_collection_lifetimes(timeline, "indicator_value"), CALL_ORDER
    )
    entries = materialize(
        explode_collection_entries(collections, parsed.where("importable"))
    )
    active = collections.where(~F.col("deleted")).drop("spell", "deleted")
    store.restore(
        active, entries.join(active, "id", "left_semi"), highest_id=collections.count()
    )

    creating_calls = collections.select(
        *_SESSION_KEYS, "id", F.struct(*CALL_ORDER).alias("creator")
    )
    active_id = F.when(F.col("creator") <= F.struct(*CALL_ORDER), F.col("id"))
    lookup_country = F.when(F.col("verb") == "value", F.col("country")).otherwise("")
    # List calls have a null code and unmatched calls a null id. The salted joins spread these rows across partitions.
    resolved = join_lookup(timeline, creating_calls, _SESSION_KEYS, "left").withColumns(
        {"id": active_id, "country": lookup_country}
    )
    requested_keys = (
        resolved.where(F.col("verb").isin("value", "rank"))
        .select(*_LOOKUP_KEYS)
        .dropna()
        .distinct()
    )
    matched_keys = requested_keys.join(
        _get_available_lookup_keys(entries), _LOOKUP_KEYS, "left_semi"
    ).withColumn("has_data", F.lit(True))
    with_status = join_lookup(resolved, matched_keys, _LOOKUP_KEYS, "left").withColumn(
        "status", _http_status()
    )
    has_collection = F.col("status").isin(OK, CREATED) & (F.col("verb") != "list")
    return with_status.select(
        "call_id", "verb", "status", F.when(has_collection, F.col("id")).alias("id")
    )


def _get_available_lookup_keys(entries: DataFrame) -> DataFrame:
    """Return the ``value`` and ``rank`` lookup keys each collection has data for. ``rank`` keys have an empty country."""
    lookup_keys = F.array(
        F.struct(F.lit("value").alias("verb"), F.col("country")),
        F.struct(F.lit("rank").alias("verb"), F.lit("").alias("country")),
    )
    return entries.select(
        "id", F.col("year").alias("obs_year"), F.inline(lookup_keys)
    ).distinct()


def _http_status() -> Column:
    verb = F.col("verb")
    is_invalid = F.col("argument").isNotNull()
    has_data = F.col("has_data")
    import_status = F.when(
        F.col("creator.call_id") == F.col("call_id"), CREATED
    ).otherwise(OK)
    return (
        F.when(verb.isin("import", "list") & is_invalid, BAD_REQUEST)
        .when(verb == "list", OK)
        .when(F.col("importable"), import_status)
        .when(verb.isin("get", "delete") & F.col("id").isNotNull(), OK)
        .when(has_data & is_invalid, BAD_REQUEST)
        .when(has_data, OK)
        .otherwise(NOT_FOUND)
    )
