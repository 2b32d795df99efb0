"""Tests that stored tables are updated through atomic commits."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import store as store_module
from tallyhouse.sources.keyed import KeyedTable, append_new_rows
from tallyhouse.sources.store import TableStore
from tests.support import to_multiset, make_df, rows


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def numbers(*values: int):
    return make_df("n int", zip(values))


def test_failed_transaction_leaves_store_unchanged(store):
    store.publish({"a": numbers(1), "b": numbers(1)})
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append("a", numbers(2))
        txn.properties["mark"] = 1 / 0
    with pytest.raises(Exception, match="broken"):
        store.publish(
            {
                "a": numbers(3),
                "b": numbers(3).select(
                    F.raise_error(F.lit("broken")).cast("int").alias("n")
                ),
            }
        )
    snapshot = store.snapshot()
    assert (snapshot.version, rows(snapshot.read("a")), rows(snapshot.read("b"))) == (
        1,
        [(1,)],
        [(1,)],
    )


def test_overwriting_table_from_itself_preserves_snapshot_isolation(store):
    previous = store.publish({"a": numbers(1)}).read("a")
    store.publish({"a": previous.select((F.col("n") + 1).alias("n"))})
    assert (rows(previous), rows(store.read("a"))) == ([(1,)], [(2,)])


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as stale_txn:
        store.publish({"a": numbers(1)})
        stale_txn.append("a", numbers(2))
    assert rows(store.read("a")) == [(1,)]


def test_snapshot_finds_latest_commit_and_noop_transaction_does_not_commit(store):
    for version in range(1, 20):
        for _ in range(2):
            with store.transaction() as txn:
                txn.properties["n"] = version
        assert (store.snapshot().version, store.snapshot().properties) == (
            version,
            {"n": version},
        )


def test_table_applies_declared_schema_and_defaults(store):
    with store.transaction() as txn:
        txn.create("t", "n bigint, flag boolean", defaults={"flag": False})
    assert (store.read("t").dtypes, rows(store.read("t"))) == (
        [("n", "bigint"), ("flag", "boolean")],
        [],
    )
    with store.transaction() as txn:
        txn.append("t", make_df("n string", [("1",)]))
        txn.create("t", "other string")
        txn.append("t", make_df("flag string, n string", [(None, "2")]))
    assert to_multiset(store.read("t")) == to_multiset([(1, False), (2, None)])
    with store.transaction() as txn:
        txn.create("t", "other string", replace=True)
    assert (store.read("t").columns, rows(store.read("t"))) == (["other"], [])


def test_delete_rewrites_table_as_single_part_directory(spark, store):
    with store.transaction() as txn:
        txn.append("t", numbers(-1))
        txn.append("t", spark.range(0, 6, numPartitions=3).toDF("n"))
    for key in (0, 2, 3, 9):
        with store.transaction() as txn:
            txn.delete("t", numbers(key))
    assert to_multiset(store.read("t")) == to_multiset([(-1,), (1,), (4,), (5,)])
    assert [Path(path).is_dir() for path in store.snapshot().paths("t")] == [True]


def test_removing_stale_paths_leaves_exactly_the_current_rows(spark, store):
    store.publish({"t": numbers(7)})
    store.publish({"t": spark.range(0, 4, numPartitions=2).toDF("n")})
    store.write_part("t", numbers(8), "parquet")
    with store.transaction() as txn:
        txn.delete("t", numbers(0))
    for path in map(Path, store.snapshot().stale_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    on_disk = spark.read.parquet(f"{store.root}/t/*")
    assert (
        to_multiset(store.read("t"))
        == to_multiset(on_disk)
        == to_multiset([(1,), (2,), (3,)])
    )


def test_delete_from_empty_table_is_noop(store):
    with store.transaction() as txn:
        txn.create("t", "n int")
        txn.delete("t", numbers(1))
    assert rows(store.read("t")) == []


def test_upsert_keeps_latest_row_across_compactions(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLD_WIDTH", 2)
    table = KeyedTable("t", ("k",), ("at",))
    part_counts = []
    for version in (3, 1, 7, 2, 7, 0):
        with store.transaction() as txn:
            table.upsert(
                txn, make_df("k int, at int", [(version % 2, version), (9, -version)])
            )
            part_counts.append(len(txn.paths("t")))
    assert part_counts == [1, 1, 2, 1, 2, 2]
    assert (
        to_multiset(table.read(store.snapshot()))
        == to_multiset(store.read("t"))
        == to_multiset([(0, 2), (1, 7), (9, 0)])
    )
    assert to_multiset(
        table.read(store.snapshot(), only=make_df("k int", [(0,), (9,)]))
    ) == to_multiset([(0, 2), (9, 0)])


def test_append_new_rows_treats_nulls_as_equal(store):
    with store.transaction() as txn:
        append_new_rows(
            txn,
            "t",
            make_df("at int, s string", [(1, None), (1, None), (5, "a")]),
            "at",
        )
        appended = append_new_rows(
            txn, "t", make_df("at int, s string", [(1, None), (1, "a")]), "at"
        )
    assert rows(appended) == [(1, "a")]
    assert store.read("t").count() == 3
