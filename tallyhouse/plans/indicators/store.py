"""The persistent store of collections."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.operators.merge import (
    get_rows_to_insert,
    assign_ids,
    delete_by_key,
    earliest_rows,
)
from tallyhouse.operators.ranking import top_or_bottom_n
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.indicators import pages, reads
from tallyhouse.plans.indicators.calls import (
    CALL_ORDER,
    filter_calls_by_verb,
    get_import_attempts,
    is_valid_code,
    deduplicate_attempts,
)
from tallyhouse.plans.indicators.responses import YEARS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layouts import IdRangeLayout
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, Transaction

# A header's fetch_id and an entry's page are set only for paginated imports.
SCHEMAS = {
    "headers": """
        id bigint, indicator_code string, indicator_value string, called_at timestamp_ntz, call_id bigint, run int,
        fetch_id bigint""",
    "entries": "id bigint, pos int, country string, year int, value double, page int",
}

# At 1,000 entries per collection, each partition of the entries table is about 100 MB.
IDS_PER_RANGE = 10_000

_LABEL_COLUMNS = ("id", "indicator_code", "indicator_value")


class CollectionStore:
    """Transactional store of collection headers, their entries, and the highest id ever assigned.

    All three are committed atomically. Readers never see a header without its entries, an interrupted run changes
    nothing and consumes no ids, and the ids of deleted collections are never reused.

    Both tables are partitioned into ranges of ``ids_per_range`` ids, set when the store is created. Reads by id scan
    only the matching partitions, and deletes rewrite only the affected ones.
    """

    def __init__(self, tables: TableStore, ids_per_range: int = IDS_PER_RANGE):
        if ids_per_range < 1:
            raise ValueError("A range must hold at least one id")
        self.tables = tables
        with tables.transaction() as txn:
            txn.properties.setdefault("highest_id", 0)
            for name, schema in SCHEMAS.items():
                txn.create(name, schema, layout=IdRangeLayout("id", ids_per_range))

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, ids_per_range: int = IDS_PER_RANGE
    ) -> CollectionStore:
        """Open the store at ``root``, creating its tables if they do not exist."""
        return cls(TableStore(spark, root), ids_per_range)

    def import_calls(
        self,
        calls: DataFrame,
        run: int | None = None,
        years: tuple[int, int] = YEARS,
        keep_zero: bool = False,
    ) -> DataFrame:
        """Create a collection for each code not yet in the store, from its earliest successful import call.

        Returns each import call with its ``status`` (``invalid``, ``not_found``, ``exists`` or ``created``) and the
        collection's ``id``, ``uri`` and ``creation_time``. Existing collections are never refreshed, so runs may
        overlap. ``run`` is recorded in the new headers.
        """
        attempts = materialize(
            deduplicate_attempts(get_import_attempts(calls, years, keep_zero))
        )
        first_imports = attempts.where("is_first").drop("is_first", "importable")
        with self.tables.transaction() as txn:
            previous_highest_id = txn.properties["highest_id"]
            to_insert = delete_by_key(
                first_imports.drop("entries"),
                txn.read("headers").select("indicator_code"),
            )
            created = assign_ids(
                to_insert, CALL_ORDER, after=previous_highest_id
            ).withColumn("run", F.lit(run))
            _append_collections(
                txn,
                created,
                first_imports.join(created, "call_id").select(
                    "id", F.inline("entries")
                ),
            )
            return _build_import_statuses(
                attempts, txn.read("headers"), previous_highest_id
            )

    def import_pages(
        self,
        raw_pages: DataFrame,
        years: tuple[int, int] = YEARS,
        keep_zero: bool = False,
    ) -> None:
        """Create a collection for each code not yet in the store, from the complete fetch with the earliest page 1.

        A fetch that is incomplete or has an invalid code is skipped and recorded in ``rejected_fetches``, until a
        later run receives all its pages. The import is idempotent.
        """
        deduplicated = materialize(pages.deduplicate_pages(raw_pages, years, keep_zero))
        fetches = materialize(pages.validate_fetches(deduplicated))
        complete = fetches.where(F.col("reason").isNull()).drop("reason")
        rejected = fetches.where(F.col("reason").isNotNull()).select(
            *pages.FETCH_KEYS, "reason"
        )
        with self.tables.transaction() as txn:
            to_insert = get_rows_to_insert(
                txn.read("headers"), complete, ["indicator_code"], pages.LANDING_ORDER
            )
            created = assign_ids(
                to_insert, pages.LANDING_ORDER, after=txn.properties["highest_id"]
            )
            headers = created.withColumnRenamed("fetched_at", "called_at").drop(
                "landing_id"
            )
            _append_collections(
                txn, headers, pages.combine_page_entries(deduplicated, created)
            )

            txn.create("rejected_fetches", rejected.schema)
            existing_rejections = txn.read("rejected_fetches")
            complete_keys = complete.select(*pages.FETCH_KEYS)
            if not existing_rejections.join(
                complete_keys, pages.FETCH_KEYS, "left_semi"
            ).isEmpty():
                txn.delete("rejected_fetches", complete_keys)
            if not (
                new_rejections := join_null_safe(
                    rejected, existing_rejections, pages.FETCH_KEYS, "left_anti"
                )
            ).isEmpty():
                txn.append("rejected_fetches", new_rejections)

    def delete_calls(self, calls: DataFrame) -> DataFrame:
        """Apply delete calls, removing the matching collections and their entries.

        Returns one row per delete call. The earliest call for a stored code has ``status`` ``deleted``, the
        collection's ``id`` and ``entries_removed``; all others are ``not_found``.
        """
        deletes = filter_calls_by_verb(calls, "delete", "called_at", "indicator_code")
        with self.tables.transaction() as txn:
            stored = txn.read("headers").select("indicator_code", "id")
            first_deletes = earliest_rows(deletes, ["indicator_code"], CALL_ORDER)
            removed = materialize(
                first_deletes.join(stored, "indicator_code").select("call_id", "id")
            )
            with_entries = removed.join(_delete_collections(txn, removed), "id", "left")
        entry_counts = with_entries.groupBy("call_id", "id").agg(
            F.count("pos").alias("entries_removed")
        )
        return deletes.join(entry_counts, "call_id", "left").select(
            "call_id",
            "indicator_code",
            F.when(F.col("id").isNull(), "not_found")
            .otherwise("deleted")
            .alias("status"),
            "id",
            F.coalesce("entries_removed", F.lit(0)).alias("entries_removed"),
        )

    def delete(self, ids: DataFrame) -> DataFrame:
        """Delete the collections in the ``id`` column. Returns each distinct id as ``deleted`` or ``not_found``."""
        with self.tables.transaction() as txn:
            headers = txn.read("headers", ranges=txn.ranges_of("headers", ids))
            stored = headers.select("id", F.lit("deleted").alias("status"))
            statuses = materialize(
                ids.select("id").distinct().join(stored, "id", "left")
            )
            _delete_collections(txn, statuses.dropna())
        return statuses.fillna("not_found", ["status"])

    def restore(self, headers: DataFrame, entries: DataFrame, highest_id: int) -> None:
        """Overwrite the entire contents of the store."""
        with self.tables.transaction() as txn:
            for name, df in {"entries": entries, "headers": headers}.items():
                txn.create(name, SCHEMAS[name], replace=True, layout=txn.layout(name))
                txn.append(name, df)
            txn.properties["highest_id"] = highest_id

    def repartition(self, ids_per_range: int) -> None:
        """Rewrite the store with a new id range size. This also compacts the files from small imports."""
        if ids_per_range < 1:
            raise ValueError("A range must hold at least one id")
        with self.tables.transaction() as txn:
            for name, schema in SCHEMAS.items():
                df = txn.read(name)
                txn.create(
                    name,
                    schema,
                    replace=True,
                    layout=IdRangeLayout("id", ids_per_range),
                )
                txn.append(name, df)

    def list(self, sort_spec: str | None = None) -> DataFrame:
        """List all collections, ordered by ``sort_spec``; see ``reads.list_collections``."""
        return reads.list_collections(self.tables.read("headers"), sort_spec)

    def inventory(self) -> DataFrame:
        """Return every collection with the run that created it and its entry count."""
        snapshot = self.tables.snapshot()
        entry_counts = (
            snapshot.read("entries").groupBy("id").agg(F.count("*").alias("n_entries"))
        )
        with_counts = snapshot.read("headers").join(entry_counts, "id", "left")
        return with_counts.select(
            "id",
            "indicator_code",
            "indicator_value",
            format_iso_timestamp("called_at").alias("creation_time"),
            F.col("run").alias("created_in_run"),
            F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up collections by an ``id`` or ``indicator_code`` column, each with its ``entries`` in source order."""
        snapshot = self.tables.snapshot()
        ranges = snapshot.ranges_of("headers", keys) if "id" in keys.columns else None
        headers = snapshot.read("headers", ranges=ranges).join(
            keys, keys.columns, "left_semi"
        )
        entries = snapshot.read(
            "entries", ranges=snapshot.ranges_of("entries", headers)
        )
        entry = F.when(
            F.col("pos").isNotNull(), F.struct("pos", "country", "year", "value")
        )
        joined = headers.join(entries, "id", "left")
        return joined.groupBy(*headers.columns).agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )

    def observations(self, *header_columns: str) -> DataFrame:
        """Join every entry to its ``header_columns`` (by default id, code and label), as input for ``reads``."""
        snapshot = self.tables.snapshot()
        labels = snapshot.read("headers").select(*header_columns or _LABEL_COLUMNS)
        return labels.join(snapshot.read("entries"), "id")

    def value(self, collection_id: int, year: int, country: str) -> DataFrame:
        """Return a collection's first entry for a year and country, if any. Use ``reads.lookup_values`` for batches."""
        return (
            self._year(collection_id, year)
            .where(F.col("country") == country)
            .orderBy("pos")
            .limit(1)
            .drop("pos")
        )

    def rank(
        self, collection_id: int, year: int, top_spec: str | None = None
    ) -> DataFrame:
        """Return a collection's entries for a year: all in source order, the top N (``N``) or the bottom N (``-N``).

        Raises ``ValueError`` if ``top_spec`` is invalid. Use ``reads.rank_years`` for batches.
        """
        return top_or_bottom_n(
            self._year(collection_id, year), "value", top_spec, source_order=["pos"]
        ).drop("pos")

    def _year(self, collection_id: int, year: int) -> DataFrame:
        snapshot = self.tables.snapshot()
        headers, entries = (
            snapshot.read(name, ranges=snapshot.ranges_of(name, collection_id))
            for name in SCHEMAS
        )
        observations = headers.select(*_LABEL_COLUMNS).join(entries.drop("page"), "id")
        return observations.where(
            (F.col("id") == collection_id) & (F.col("year") == year)
        )


def _append_collections(
    txn: Transaction, headers: DataFrame, entries: DataFrame
) -> None:
    if n_created := headers.count():
        txn.append("entries", entries)
        txn.append("headers", headers)
        txn.properties["highest_id"] += n_created


def _delete_collections(txn: Transaction, collections: DataFrame) -> DataFrame:
    """Delete collections that are known to exist. Returns the affected partitions' entries from before the delete."""
    ids = collections.select("id")
    ranges = txn.ranges_of("headers", ids)
    previous_entries = txn.read("entries", ranges=ranges)
    run_concurrently(
        ids.sparkSession, [partial(txn.delete, name, ids, ranges) for name in SCHEMAS]
    )
    return previous_entries


def _build_import_statuses(
    attempts: DataFrame, headers: DataFrame, previous_highest_id: int
) -> DataFrame:
    stored = headers.select(
        "indicator_code", "id", "called_at", F.col("call_id").alias("created_by")
    )
    calls = attempts.where(~F.col("is_first")).select(
        "call_id", "indicator_code", "importable"
    )
    status = (
        F.when(~is_valid_code(F.col("indicator_code")), "invalid")
        .when(~F.col("importable"), "not_found")
        .when(
            (F.col("created_by") == F.col("call_id"))
            & (F.col("id") > previous_highest_id),
            "created",
        )
        .otherwise("exists")
    )
    collection_id = F.when(F.col("importable"), F.col("id"))
    return join_skewed(calls, stored, ["indicator_code"], "call_id", "left").select(
        "call_id",
        "indicator_code",
        status.alias("status"),
        collection_id.alias("id"),
        reads.collection_uri(collection_id).alias("uri"),
        F.when(F.col("importable"), format_iso_timestamp("called_at")).alias(
            "creation_time"
        ),
    )
