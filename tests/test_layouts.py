"""Test that ID range partitioning prunes reads and deletes, and that bucketing avoids a shuffle in the film join."""

from __future__ import annotations

import re
import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.plans.films import preparation, queries
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.plans.films.stored import open_films, store_films
from tallyhouse.plans.indicators.requests import answer_requests
from tallyhouse.plans.indicators.store import SCHEMAS, CollectionStore
from tallyhouse.sources.layouts import IdRangeLayout
from tallyhouse.sources.store import TableStore
from tests.messy import generate_film_tables
from tests.support import to_multiset, make_df, rows
from tests.test_indicators import SERIES_RESPONSE, make_call_log_df
from tests.test_plans import plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def collections(spark, tmp_path):
    """Return a store with IDs 1-35 (three entries each) in four range partitions; the third spans two imports."""
    store = CollectionStore.open(spark, str(tmp_path), ids_per_range=10)
    for n_codes in (25, 35):
        store.import_calls(
            make_call_log_df(
                *[("import", f"C{n}", SERIES_RESPONSE) for n in range(1, n_codes + 1)]
            )
        )
    return store


def ids(*values: int | None):
    return make_df("id bigint", zip(values))


def files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_delete_rewrites_only_affected_partitions(collections, tmp_path):
    files_before, original_df = files(tmp_path), collections.observations()
    assert to_multiset(collections.delete(ids(22, 36, 0))) == to_multiset(
        [(22, "deleted"), (36, "not_found"), (0, "not_found")]
    )
    new_files = files(tmp_path) - files_before
    assert {path.parent.name for path in new_files} == {"id_range=2"}
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 9 + 9 * 3
    assert (
        to_multiset(collections.observations())
        == to_multiset(original_df.where("id <> 22"))
        and original_df.count() == 35 * 3
    )

    files_before = files(tmp_path)
    assert rows(collections.delete_calls(make_call_log_df(("delete", "C3")))) == [
        (1, "C3", "deleted", 3, 3)
    ]
    assert {path.parent.name for path in files(tmp_path) - files_before} == {
        "id_range=0"
    }


def test_unmatched_delete_writes_nothing_and_interrupted_delete_is_atomic(
    collections, tmp_path, monkeypatch
):
    paths_before = set(tmp_path.rglob("*"))
    write_part = collections.tables.write_part
    assert {
        row.status for row in collections.delete(ids(0, 36, -5, 10**15, None)).collect()
    } == {"not_found"}
    assert rows(
        collections.delete_calls(make_call_log_df(("delete", "other"))).select("status")
    ) == [("not_found",)]
    assert set(tmp_path.rglob("*")) == paths_before

    def fail_on_headers_write(name, *args):
        if name == "headers":
            raise InterruptedError
        return write_part(name, *args)

    monkeypatch.setattr(collections.tables, "write_part", fail_on_headers_write)
    with pytest.raises(InterruptedError):
        collections.delete(ids(7))
    assert collections.observations().count() == 35 * 3


def test_read_by_id_prunes_other_partitions(collections, tmp_path):
    for result_df in (
        collections.value(12, 2012, "D"),
        collections.rank(12, 2012),
        collections.fetch(ids(12, 99)),
    ):
        assert {Path(path).parent.name for path in result_df.inputFiles()} == {
            "id_range=1"
        }
        assert (
            len(re.findall(r"PartitionFilters: \[[^\]]*id_range", plan(result_df))) == 2
        )
        assert {row.id for row in result_df.collect()} == {12}

    # Corrupt the other partitions of the entries table so that reading any of them would fail.
    for path in files(tmp_path / "entries"):
        if path.parent.name != "id_range=1":
            path.write_bytes(b"not parquet")
    schema = "call_id bigint, verb string, id bigint, obs_year int, top_spec string, country string, sort_spec string"
    assert (
        answer_requests(str(tmp_path), make_df(schema, [(1, "get", 12)])).count() == 3
    )


def test_unpartitioned_store_works_and_can_be_repartitioned(spark, tmp_path):
    tables = TableStore(spark, str(tmp_path))
    with tables.transaction() as txn:
        for name, schema in SCHEMAS.items():
            txn.create(name, schema)
    store = CollectionStore(tables)
    store.import_calls(
        make_call_log_df(*[("import", code, SERIES_RESPONSE) for code in "ABCD"])
    )
    main(["delete", str(tmp_path), "1"])
    rows_before = to_multiset(store.observations())
    main(["repartition", str(tmp_path), "2"])
    assert to_multiset(store.observations()) == rows_before and rows_before.total() == 9
    assert [Path(path).name for path in tables.snapshot().paths("entries")] == [
        "id_range=1",
        "id_range=2",
    ]


def test_partitioned_appends_and_deletes_match_list_based_reference(spark, tmp_path):
    store, rng, expected_ids = (
        TableStore(spark, str(tmp_path / "a store")),
        Random(0),
        [],
    )
    with store.transaction() as txn:
        txn.create("t", "id bigint", layout=IdRangeLayout("id", 4))
        for _ in range(4):
            added, removed = rng.choices([None, *range(-2, 14)], k=6), rng.sample(
                range(-2, 16), 7
            )
            txn.append("t", ids(*added))
            txn.delete("t", ids(*removed))
            expected_ids = [
                value for value in expected_ids + added if value not in removed
            ]
    for path in store.snapshot().stale_paths():
        shutil.rmtree(path)
    on_disk_df = spark.read.parquet(f"{store.root}/t").select("id")
    assert (
        to_multiset(store.read("t"))
        == to_multiset(on_disk_df)
        == to_multiset(zip(expected_ids))
    )


def test_reopened_bucketed_tables_join_without_shuffle(spark, tmp_path):
    source = FilmTables(
        *[
            make_df(name, records)
            for name, records in generate_film_tables(Random(0)).items()
        ]
    )
    store_films(source, str(tmp_path / "first"), n_buckets=2)
    folder = str(shutil.copytree(tmp_path / "first", tmp_path / "it's a copy"))
    stored = open_films(spark, folder)
    for view in (
        lambda films: films.with_clean_cast().films(),
        lambda films: films.weighted_movies(),
    ):
        assert "Exchange" not in plan(view(stored)) and to_multiset(
            view(stored)
        ) == to_multiset(view(source))
    prepared_df = queries.prepared_films(spark, folder)
    assert "Exchange hashpartitioning" not in plan(prepared_df) and to_multiset(
        prepared_df
    ) == to_multiset(preparation.prepare_films(source))
    assert "SelectedBucketsCount: 1 out of 2" in plan(
        stored.joined().where("movie_id = 3")
    )


def test_hot_key_is_excluded_from_buckets(spark, tmp_path):
    movies_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS movie_id", "id AS budget", "1 AS revenue"
    )
    credits_df = spark.range(4000).selectExpr(
        "id DIV 2 AS movie_id", "string(id) AS cast_list"
    )
    source = FilmTables(movies_df, credits_df)
    stored = store_films(source, str(tmp_path), n_buckets=8)
    rows_per_file = rows(stored.bucketed.movies.groupBy(F.input_file_name()).count())
    assert len(rows_per_file) == 8 and max(n for _, n in rows_per_file) < 3000 / 8
    assert to_multiset(stored.joined()) == to_multiset(source.joined())
    assert to_multiset(stored.weighted_credits()) == to_multiset(
        source.weighted_credits()
    )
