"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketch aggregates fall back to sort-based aggregation above this many groups per task. The default is 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming and iterative graph jobs repeat the same stages; the default of 100 entries forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Keep streaming state off-heap and on disk so it can exceed available memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Spark estimates table size from compressed files. Broadcast rows can take this many times as much memory.
FILE_EXPANSION_FACTOR = 16

# Exceptions raised when a query fails during planning or execution.
QUERY_ERRORS = (PySparkException, Py4JJavaError)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", settings)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for jobs started inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def scaled_size_estimates(spark: SparkSession) -> AbstractContextManager[None]:
    """Base broadcast decisions on estimated in-memory table size for jobs started inside the ``with`` block.

    Concurrent jobs need this because the driver holds all their broadcasts at once.
    """
    name = "spark.sql.sources.fileCompressionFactor"
    return setting(
        spark, name, str(max(float(spark.conf.get(name)), FILE_EXPANSION_FACTOR))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_root_cause(error: Exception) -> str:
    """Return the first line of the error message, unwrapping Java exceptions to their root cause."""
    if isinstance(error, Py4JJavaError):
        error = error.java_exception
        while error.getCause() is not None:
            error = error.getCause()
    return str(error).strip().partition("\n")[0]
