"""Read a landing directory as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import TableStore, Transaction

BatchStep = Callable[[Transaction, DataFrame], object]

# Spark rejects an aggregation after another stateful operator, since a watermark could drop upstream rows or a key's
# updates could be double-counted. These streams have no watermark, and either sum deltas or keep the latest update.
_CORRECTNESS_CHECK_CONF = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)


class StatefulStep(NamedTuple):
    """A streaming aggregation backed by Spark's state store, and a batch step that writes its updated rows."""

    aggregate: Callable[[DataFrame], DataFrame]
    commit: BatchStep


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def start_stream(
    feed: DataFrame,
    store: TableStore,
    step: BatchStep | StatefulStep,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply ``step`` to each batch atomically, at an interval such as ``"1 minute"`` or until the feed is drained.

    The checkpoint is saved inside the store, so a restarted query resumes. Each commit also records the batch id, so
    a batch that Spark replays after a crash only updates the state store.
    """
    aggregate, commit = step if isinstance(step, StatefulStep) else (None, step)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.transaction() as txn:
            df = materialize(batch_df) if aggregate else batch_df
            if txn.properties.get("batch_id") != batch_id:
                commit(txn, df)
                txn.properties["batch_id"] = batch_id

    writer = (
        (aggregate(feed) if aggregate else feed)
        .writeStream.outputMode("update")
        .foreachBatch(commit_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = feed.sparkSession.conf
    original_value = conf.get(_CORRECTNESS_CHECK_CONF)
    conf.set(_CORRECTNESS_CHECK_CONF, "false")
    try:
        return writer.start(checkpointLocation=f"{store.root}/_progress")
    finally:
        conf.set(_CORRECTNESS_CHECK_CONF, original_value)
