"""Micro-batch steps for the call log, and readers for their result tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.indicators.calls import (
    CALL_ORDER,
    get_import_attempts,
    observations,
    filter_successful_imports,
    with_import_content,
)
from tallyhouse.sources.keyed import KeyedTable, append_new_rows
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.streaming.counters import add_counts, upsert_versioned
from tallyhouse.streaming.runner import StatefulStep
from tallyhouse.streaming.timelines import fold_in_time_order

COLLECTIONS = KeyedTable(
    "collection_entries", ("indicator_code",), CALL_ORDER, keep_earliest=True
)
STATES = KeyedTable("collection_states", ("indicator_code",), ("as_of",))
HOURLY_COUNTS = KeyedTable("hourly_counts", ("day", "window_start", "verb"), ("as_of",))

_EFFECT = "struct<starts_with_import: boolean, live: boolean, n_created: bigint, live_call_id: bigint>"


def import_collections(change: Transaction, calls: DataFrame) -> None:
    """Upsert the entries from each indicator code's earliest successful import, even if it arrives out of order."""
    COLLECTIONS.upsert(change, filter_successful_imports(get_import_attempts(calls)))


def read_collection_entries(snapshot: Snapshot) -> DataFrame:
    """Read the entries written by ``import_collections``, with their source call."""
    return observations(
        COLLECTIONS.read(snapshot).select("indicator_code", "call_id", "entries")
    )


def track_collections(span_seconds: int = 600) -> StatefulStep:
    """Build a stateful step that tracks which collections are live.

    A late call can change the effect of all later ones, so each distinct import and delete is stored, without its
    response, by indicator code and time bucket. A batch re-aggregates only the affected buckets (see ``timelines``).
    """

    def aggregate(calls: DataFrame) -> DataFrame:
        parsed = with_import_content(
            calls.where(F.col("verb").isin("import", "delete"))
        )
        events = parsed.where(
            F.col("importable") | (F.col("verb") == "delete")
        ).withColumn("summary", _call_effect())
        return fold_in_time_order(
            events, "indicator_code", CALL_ORDER, _combine_effects, span_seconds
        )

    def commit(change: Transaction, summaries: DataFrame) -> None:
        n_deleted = (F.col("n_created") - F.col("live").cast("int")).alias("n_deleted")
        created = summaries.select("indicator_code", "summary.*").where("n_created > 0")
        upsert_versioned(
            change,
            STATES,
            created.select(
                "indicator_code", "live", "n_created", n_deleted, "live_call_id"
            ),
        )

    return StatefulStep(aggregate, commit)


def read_collection_states(snapshot: Snapshot) -> DataFrame:
    """Read the collection states written by ``track_collections``."""
    return STATES.read(snapshot).drop("as_of")


def count_calls(change: Transaction, calls: DataFrame) -> None:
    """Count distinct calls and distinct indicator codes per hourly window and verb.

    Each call is exploded into two rows, one for its id and one for its code. Only previously unseen rows increment the
    counts. Both tables include the day, so a batch can skip the files of all other days.
    """
    dedup_keys = F.array(
        F.struct("call_id", F.lit(None).cast("string").alias("indicator_code")),
        F.struct(F.lit(None).cast("bigint").alias("call_id"), "indicator_code"),
    )
    hourly = calls.withColumn("window_start", F.window("called_at", "1 hour")["start"])
    dated = hourly.withColumn("day", F.col("called_at").cast("date"))
    new_rows = append_new_rows(
        change,
        "sightings",
        dated.select(*HOURLY_COUNTS.keys, F.inline(dedup_keys)),
        clustered_by="day",
    )
    counts = [
        F.count("call_id").alias("n_calls"),
        F.count("indicator_code").alias("n_indicators"),
    ]
    add_counts(
        change, HOURLY_COUNTS, new_rows.groupBy(*HOURLY_COUNTS.keys).agg(*counts)
    )


def read_call_counts(snapshot: Snapshot) -> DataFrame:
    """Read the hourly counts written by ``count_calls``."""
    return HOURLY_COUNTS.read(snapshot).drop("day", "as_of")


def _call_effect() -> Column:
    """Return the effect of a single import or delete, assuming no collection is live before it."""
    is_import = F.col("importable")
    return F.struct(
        is_import,
        is_import,
        is_import.cast("bigint"),
        F.when(is_import, F.col("call_id")),
    ).cast(_EFFECT)


def _combine_effects(earlier: Column, later: Column) -> Column:
    """Merge the effects of adjacent call sequences. A leading import in ``later`` is a no-op if ``earlier`` ends live."""
    n_added = later["n_created"] - (earlier["live"] & later["starts_with_import"]).cast(
        "int"
    )
    live_call_id = F.when(
        later["live"],
        F.when(n_added > 0, later["live_call_id"]).otherwise(earlier["live_call_id"]),
    )
    return F.struct(
        earlier["starts_with_import"],
        later["live"],
        earlier["n_created"] + n_added,
        live_call_id,
    ).cast(_EFFECT)
