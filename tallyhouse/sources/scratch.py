"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import setting
from tallyhouse.sources.files import TemporaryFolder

_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the scratch root. It is deleted when the enclosing scope or the application ends."""
    return _create_temp_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the ``with`` block on exit. DataFrames backed by them must not outlive it."""
    folders: list[TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each step's shuffle files once its table is written, without waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table, optionally partitioned ``by`` a column, and read it back.

    Like ``checkpoint()``, this truncates the lineage and survives executor loss. It also enables column pruning in
    later steps and gives the planner the actual table size. A checkpoint keeps the previous size estimate, which grows
    without bound in iterative joins.
    """
    return _write(df, _create_temp_folder(df.sparkSession, "step"), by)


class RollingTable:
    """A scratch table that holds the state of an iterative computation and retains only the latest version."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Materialize the next version, which may depend on the previous one, then delete the previous version.

        If ``transform`` is given, the next version is ``transform(df)``, and any scratch tables it creates are deleted.
        """
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession, "pass"
        )
        with scratch_scope():
            written_df = _write(transform(df), self._folder)
        if previous_folder:
            previous_folder.discard()
        return written_df

    def discard(self) -> None:
        """Delete the latest version. DataFrames backed by it must not be used afterwards."""
        if self._folder:
            self._folder.discard()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_scratch_root(spark), label)
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder


def _write(df: DataFrame, folder: TemporaryFolder, by: str | None = None) -> DataFrame:
    df.write.parquet(folder.path, mode="append", partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
