"""Key-based deduplication, upserts, inserts and deletes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import with_row_number


def latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    return _pick_row_per_key(df, keys, order_by, F.max)


def earliest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``latest_rows``, but keep the earliest row per key."""
    return _pick_row_per_key(df, keys, order_by, F.min)


def merge_latest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, keeping the entire latest row for each key.

    ``merge_action`` is ``kept`` for keys only in the target, ``inserted`` for keys only in the source, and ``updated``
    for keys in both.
    """
    combined = target.withColumn("_incoming", F.lit(False)).unionByName(
        source.withColumn("_incoming", F.lit(True))
    )
    action = (
        F.when(F.bool_and("_incoming"), "inserted")
        .when(F.bool_or("_incoming"), "updated")
        .otherwise("kept")
    )
    version = _build_version_struct(target.columns, keys, order_by)
    merged = combined.groupBy(*keys).agg(
        F.max(version).alias("_row"), action.alias("merge_action")
    )
    value_cols = [name for name in target.columns if name not in keys]
    return merged.select("*", "_row.*").select(*keys, *value_cols, "merge_action")


def get_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest ``source`` row for each key that is missing from ``target``."""
    return delete_by_key(earliest_rows(source, keys, order_by), target.select(*keys))


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Append one row per new key to ``target``, leaving existing rows unchanged."""
    return target.unionByName(get_rows_to_insert(target, source, keys, order_by))


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add a sequential ``id`` column. Pass the highest ID ever assigned as ``after`` to prevent reuse."""
    return with_row_number(df, order_by, "id", after)


def delete_by_key(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows of ``target`` that match a row of ``keys`` on all columns of ``keys``."""
    return target.join(keys, keys.columns, "left_anti").select(*target.columns)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(
        agg_func(_build_version_struct(df.columns, keys, order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def _build_version_struct(
    col_names: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Pack a row's values into a struct that sorts by ``order_by``. Other values break ties, so retries are deterministic."""
    return F.struct(
        *order_by, *[name for name in col_names if name not in (*keys, *order_by)]
    )
