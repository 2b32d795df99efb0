"""Fold each key's events in event-time order, in a stream with out-of-order and duplicate events.

A late event can change the effect of all later ones, so distinct events are stored by key and time bucket. The buckets
are the leaves of a tree of streaming aggregations. Each node has one slot per child, holding that child's latest
summary. As a result, node size doesn't grow with a key's history, a hot key is spread over many state rows, and an
event updates one row per level.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_OUT = 64

# Buckets cover this many seconds from the Unix epoch. Out-of-range events go, in order, into the first or last bucket.
_HORIZON = 2**32


def fold_in_time_order(
    events: DataFrame,
    key: str,
    order_by: tuple[str, ...],
    combine: Callable[[Column, Column], Column],
    span_seconds: int,
) -> DataFrame:
    """Return the ``summary`` of all events so far for each ``key`` in a batch. Runs in update mode.

    Each event has its own ``summary``. ``combine`` merges the summaries of two adjacent event sequences and must be
    associative. The first ``order_by`` column must be a ``TIMESTAMP_NTZ``. Duplicate events are counted once.
    """

    def fold_summaries(parts: Column) -> Column:
        summaries = parts["summary"]
        return F.aggregate(
            F.slice(summaries, 2, F.size(summaries)), summaries[0], combine
        ).alias("summary")

    last_node = _HORIZON // span_seconds
    bucket = F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {order_by[0]}) DIV {span_seconds}"
    )
    node = F.least(F.greatest(bucket, F.lit(0)), F.lit(last_node)).alias("node")
    buckets = events.groupBy(key, node).agg(
        F.sort_array(F.collect_set(F.struct(*order_by, "summary"))).alias("parts")
    )
    level = buckets.select(
        key,
        "node",
        F.size("parts").cast("bigint").alias("n_events"),
        fold_summaries(F.col("parts")),
    )
    while last_node:
        # Events are append-only, so a child's latest summary is the one with the highest event count.
        child = F.struct("n_events", "summary")
        slots = [
            F.max(F.when(F.col("node") % FAN_OUT == slot, child))
            for slot in range(FAN_OUT)
        ]
        parent = F.expr(f"node DIV {FAN_OUT}").alias("parent")
        nodes = level.groupBy(key, parent).agg(
            F.array_compact(F.array(*slots)).alias("parts")
        )
        n_events = F.aggregate(
            "parts.n_events", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        level = nodes.select(
            key,
            F.col("parent").alias("node"),
            n_events.alias("n_events"),
            fold_summaries(F.col("parts")),
        )
        last_node //= FAN_OUT
    return level.select(key, "summary")
