"""A directory-based table store with atomic multi-table commits.

Plain Spark writes can't replace a table safely or update two tables atomically. Here every write goes to a new
directory, a *part*, and becomes visible only when a small commit file references it::

    <root>/<table>/<part>/...        ordinary Parquet, CSV or JSON files
    <root>/_commits/<version>.json   each table's schema, key, layout and parts, with the append count of each part

A table partitioned by ``IdRangeLayout`` is rewritten one range partition at a time: the commit lists the active
partitions of each part.

A failed job leaves the last commit intact, and a DataFrame that is being read stays valid because no files are
overwritten or deleted. A store assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import conform_to_schema
from tallyhouse.operators.joins import (
    skew_join_for_grouping,
    aggregate_for_skew_join,
    union_all,
)
from tallyhouse.operators.lookups import filter_to_value_range
from tallyhouse.operators.merge import delete_by_key, earliest_rows, latest_rows
from tallyhouse.session import scaled_size_estimates, run_concurrently
from tallyhouse.sources.catalog import create_literal_df
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.files import Folder
from tallyhouse.sources.json_files import read_json, write_json
from tallyhouse.sources.layouts import (
    RANGE_COLUMN,
    BucketLayout,
    IdRangeLayout,
    read_range_partitions,
    list_range_partitions,
)
from tallyhouse.sources.schemas import as_struct

# Number of parts merged into one at each compaction tier.
FOLD_WIDTH = 8

_READERS = {
    "parquet": lambda spark, paths, schema: spark.read.schema(schema).parquet(*paths),
    "csv": partial(read_csv, split=False),
    "json": read_json,
}
_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "csv": write_csv,
    "json": write_json,
}


class TableKey(NamedTuple):
    """Deduplication key: keep the latest row by ``order_by`` per ``columns``, or the earliest if ``keep_earliest``."""

    columns: Sequence[str]
    order_by: Sequence[str]
    keep_earliest: bool = False


class Snapshot:
    """A store's tables and ``properties`` as of one commit."""

    def __init__(self, store: TableStore, version: int, state: dict):
        self.store = store
        self.version = version
        self.properties: dict = state["properties"]
        self._tables: dict[str, dict] = state["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def layout(self, name: str) -> IdRangeLayout | BucketLayout | None:
        """Return a table's partitioning or bucketing layout, if it has one."""
        layout_config = self._tables[name].get("layout")
        return layout_config and (
            IdRangeLayout if "width" in layout_config else BucketLayout
        )(**layout_config)

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories. For a keyed table, these may also contain superseded row versions."""
        return self._paths(name, self._tables[name]["parts"])

    def read(
        self,
        name: str,
        only: DataFrame | None = None,
        ranges: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, deduplicated by its key if it has one.

        ``only`` restricts the result to the keys in that DataFrame, with file skipping on the first key column.
        ``ranges``, as returned by ``ranges_of``, prunes all other partitions without listing their directories.
        """
        table = self._tables[name]
        df = self._read_parts(name, table["parts"], ranges)
        if only is not None:
            keys = table["key"]["columns"]
            pruned_df = filter_to_value_range(df, only, keys[0])
            df = skew_join_for_grouping(
                pruned_df, aggregate_for_skew_join(only, keys), keys, "left_semi"
            ).select(*df.columns)
        return self._current(name, df) if len(table["parts"]) > 1 else df

    def ranges_of(self, name: str, ids: DataFrame | int) -> set[int] | None:
        """Return the stored range partitions that could contain ``ids``, or None if the table has no ``IdRangeLayout``.

        The data collected to the driver is bounded by the highest partition number, regardless of the number of ids.
        """
        if not isinstance(layout := self.layout(name), IdRangeLayout):
            return None
        stored_ranges = {
            range_id
            for range_ids in self._tables[name]["ranges"].values()
            for range_id in range_ids
        }
        if not isinstance(ids, DataFrame):
            return stored_ranges & {max(ids, 0) // layout.width}
        range_ids = (
            ids.where(layout.number() <= max(stored_ranges, default=-1))
            .select(layout.number())
            .distinct()
        )
        return stored_ranges & {range_id for (range_id,) in range_ids.collect()}

    def stale_paths(self) -> list[str]:
        """Return the table paths that this commit doesn't reference: old versions and uncommitted writes.

        The latest commit's stale paths can be deleted while no job is using the store. Cleanup is left to the caller.
        """
        spark, stale = self.store.spark, []
        for name, table in self._tables.items():
            root = f"{self.store.root}/{name}"
            stale += [
                f"{root}/{part}"
                for part in Folder(spark, root).names()
                if part not in table["parts"]
            ]
            for part, active_ranges in table.get("ranges", {}).items():
                replaced_ranges = set(
                    list_range_partitions(spark, f"{root}/{part}")
                ).difference(active_ranges)
                stale += [
                    f"{root}/{part}/{RANGE_COLUMN}={range_id}"
                    for range_id in replaced_ranges
                ]
        return sorted(stale)

    def _current(self, name: str, df: DataFrame) -> DataFrame:
        if not (key := self._tables[name].get("key")):
            return df
        return (earliest_rows if key["keep_earliest"] else latest_rows)(
            df, key["columns"], key["order_by"]
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _paths(
        self, name: str, parts: Iterable[str], ranges: Collection[int] | None = None
    ) -> list[str]:
        if not isinstance(self.layout(name), IdRangeLayout):
            return [f"{self.store.root}/{name}/{part}" for part in parts]
        return [
            f"{self.store.root}/{name}/{part}/{RANGE_COLUMN}={range_id}"
            for part in parts
            for range_id in self._tables[name]["ranges"][part]
            if ranges is None or range_id in ranges
        ]

    def _read_parts(
        self, name: str, parts: Iterable[str], ranges: Collection[int] | None = None
    ) -> DataFrame:
        spark = self.store.spark
        schema = self._schema(name)
        layout = self.layout(name)
        if not (paths := self._paths(name, parts, ranges)):
            return create_literal_df(spark, [], schema)
        if isinstance(layout, IdRangeLayout):
            return read_range_partitions(
                spark, f"{self.store.root}/{name}", paths, schema, ranges
            )
        if isinstance(layout, BucketLayout):
            return union_all(layout.read(spark, path, schema) for path in paths)
        return _READERS[self._tables[name]["format"]](spark, paths, schema)


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers see them only after the commit."""

    def create(
        self,
        name: str,
        schema: StructType | str,
        defaults: Mapping[str, object] | None = None,
        file_format: str = "parquet",
        replace: bool = False,
        key: TableKey | None = None,
        layout: IdRangeLayout | BucketLayout | None = None,
    ) -> None:
        """Create an empty table. An existing table is left unchanged unless ``replace`` is set."""
        if replace or name not in self:
            self._tables[name] = {
                "schema": as_struct(schema).toNullable().jsonValue(),
                "defaults": dict(defaults or {}),
                "format": file_format,
                "key": key and key._asdict(),
                "layout": layout and layout._asdict(),
                "parts": {},
                "ranges": {},
            }

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows cast to the table's schema and return them as written. A new table uses the schema of ``df``."""
        self.create(name, df.schema)
        conformed_df = conform_to_schema(
            df, self._schema(name), self._tables[name]["defaults"]
        )
        return self._read_parts(
            name, [self._add_part(name, self._current(name, conformed_df), n_appends=1)]
        )

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's data and schema with those of ``df`` and return the rows as written."""
        self.create(name, df.schema, file_format=file_format, replace=True)
        return self.append(name, df)

    def delete(
        self, name: str, keys: DataFrame, ranges: Collection[int] | None = None
    ) -> None:
        """Delete the rows that match ``keys`` on all of its columns, writing the anti join result as a new version.

        With an ``IdRangeLayout``, only the partitions that contain matching rows are rewritten. Pass them as ``ranges``,
        if known, to skip the scan that finds them.
        """
        if ranges is None and isinstance(layout := self.layout(name), IdRangeLayout):
            pruned_df = self.read(
                name,
                ranges=(
                    self.ranges_of(name, keys)
                    if layout.column in keys.columns
                    else None
                ),
            )
            ranges = self.ranges_of(
                name, pruned_df.join(keys, keys.columns, "left_semi")
            )
        if parts := [
            part
            for part in self._tables[name]["parts"]
            if self._paths(name, [part], ranges)
        ]:
            self._rewrite(
                name,
                parts,
                lambda df: delete_by_key(self._current(name, df), keys),
                ranges,
            )

    def compact(self, name: str) -> None:
        """Merge the newest parts once ``FOLD_WIDTH`` of them have the same append count.

        Called after each append, this keeps both the part count and the write amplification logarithmic.
        """
        appends = self._tables[name]["parts"]
        while (
            len(newest := list(appends)[-FOLD_WIDTH:]) == FOLD_WIDTH
            and appends[newest[0]] <= appends[newest[-1]]
        ):
            self._rewrite(name, newest, partial(self._current, name))

    def _add_part(self, name: str, df: DataFrame, n_appends: int) -> str:
        table = self._tables[name]
        layout = self.layout(name)
        part = self.store.write_part(name, df, table["format"], layout)
        table["parts"][part] = n_appends
        if isinstance(layout, IdRangeLayout):
            table["ranges"][part] = list_range_partitions(
                self.store.spark, f"{self.store.root}/{name}/{part}"
            )
        return part

    def _rewrite(
        self,
        name: str,
        parts: list[str],
        transform: Callable[[DataFrame], DataFrame],
        ranges: Collection[int] | None = None,
    ) -> None:
        """Replace ``parts``, or only their partitions in ``ranges``, with one new part."""
        appends = self._tables[name]["parts"]
        ranges_by_part = self._tables[name].get("ranges", {})
        self._add_part(
            name,
            transform(self._read_parts(name, parts, ranges)),
            sum(map(appends.get, parts)),
        )
        for part in parts:
            if remaining := [
                range_id
                for range_id in ranges_by_part.pop(part, [])
                if ranges is not None and range_id not in ranges
            ]:
                ranges_by_part[part] = remaining
            else:
                del appends[part]


class TableStore:
    """A transactional store for the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self, *self._newest_commit())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the changes made in a ``with`` block, unless it raises.

        Raises ``FileExistsError`` if another writer committed in the meantime.
        """
        version, state = self._newest_commit()
        initial_json = json.dumps(state)
        yield Transaction(self, version, state)
        if json.dumps(state) != initial_json:
            self._commits.publish_text(_commit_name(version + 1), json.dumps(state))

    def publish(
        self, tables: Mapping[str, DataFrame], formats: Mapping[str, str] | None = None
    ) -> Snapshot:
        """Write tables concurrently, as Parquet unless overridden in ``formats``, and replace them atomically."""
        formats = dict.fromkeys(tables, "parquet") | dict(formats or {})
        with scaled_size_estimates(self.spark), self.transaction() as txn:
            writes = [
                partial(txn.replace, name, df, formats[name])
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
        return self.snapshot()

    def write_part(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        layout: IdRangeLayout | BucketLayout | None = None,
    ) -> str:
        """Write ``df`` to a new, uncommitted part and return the part's name."""
        # Hive-style directory names let all parts of a partitioned table be read in one scan.
        part = ("part=" if isinstance(layout, IdRangeLayout) else "") + uuid4().hex
        (layout.write if layout else _WRITERS[file_format])(
            df, f"{self.root}/{name}/{part}"
        )
        return part

    def _newest_commit(self) -> tuple[int, dict]:
        """Find the latest commit by galloping search, to avoid listing a long history. Versions must be contiguous."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return 0, {"tables": {}, "properties": {}}
        return version, json.loads(self._commits.read_text(_commit_name(version)))


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
