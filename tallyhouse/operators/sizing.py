"""Helpers for partition counts and broadcast size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Per-row overhead in a broadcast hash table, in bytes, excluding column values.
BROADCAST_ROW_OVERHEAD = 40


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan whose input splits would leave at least half the cores idle. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if not df.isStreaming and 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


def fits_broadcast(df: DataFrame, times: int = 2) -> bool:
    """Check whether the estimated size multiplied by ``times`` is within the broadcast threshold. Triggers no job."""
    return times * int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def rows_fit_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame of fixed-width columns is within the broadcast threshold. Triggers a count job."""
    return df.count() * (
        df._jdf.schema().defaultSize() + BROADCAST_ROW_OVERHEAD
    ) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
