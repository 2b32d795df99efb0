"""Test keyed table diffs against hand-computed cases and a dict-based reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.cli import main
from tallyhouse.operators.changes import diff_values
from tallyhouse.sources.store import TableStore
from tests.support import to_multiset, make_df, rows, count_shuffled_rows


def test_diff_handles_nulls_duplicates_and_column_name_collisions():
    nan = float("nan")
    schema = "difference string, `the.key` int, actual double"
    actual = [
        ("a", 1, nan),
        ("a", 1, nan),
        ("b", None, 1.5),
        ("c", 3, 0.0),
        ("d", 5, 1.0),
        ("e", 5, 1.0),
    ]
    expected = [("a", 1, nan), (None, None, 2.5), ("c", 4, 0.0), ("f", 5, 1.0)]
    diff_df = diff_values(
        make_df(schema, actual),
        make_df("x string, y bigint, z double", expected),
        ["the.key"],
    )
    value_diffs = [
        (None, "changed", "difference", "b", None),
        (None, "changed", "actual", "1.5", "2.5"),
    ]
    key_diffs = [
        (key, kind, None, None, None)
        for key, kind in {3: "excess", 4: "missing", 5: "ambiguous"}.items()
    ]
    assert to_multiset(diff_df) == to_multiset(value_diffs + key_diffs)


@pytest.mark.parametrize("n_buckets", [None, 64])
def test_diff_matches_dict_comparison(n_buckets):
    rng = Random(0)
    new, old = (
        {k: rng.choices([None, "", "a"], k=2) for k in rng.sample(range(200), 170)}
        for _ in range(2)
    )
    expected = [
        (k, "excess" if k in new else "missing", None, None, None)
        for k in new.keys() ^ old.keys()
    ]
    for k in new.keys() & old.keys():
        expected += [
            (k, "changed", name, a, b)
            for name, a, b in zip("xy", new[k], old[k])
            if a != b
        ]
    tables = [
        make_df(
            "k int, x string, y string", [(k, *values) for k, values in side.items()]
        )
        for side in (new, old)
    ]
    assert to_multiset(diff_values(*tables, ["k"], n_buckets)) == to_multiset(expected)


def test_diff_handles_empty_and_key_only_tables_and_rejects_unknown_keys():
    single_row_df = make_df("k int", [(1,)])
    empty_df = make_df("k int")
    assert rows(diff_values(empty_df, single_row_df, ["k"])) == [
        (1, "missing", None, None, None)
    ]
    assert rows(diff_values(empty_df, empty_df, ["k"])) == []
    with pytest.raises(ValueError, match="some of these columns: k"):
        diff_values(single_row_df, single_row_df, ["other"])


def test_diff_finds_single_changed_value_without_full_shuffle(spark, tmp_path):
    paths = [f"{tmp_path}/copy", f"{tmp_path}/source"]
    for path, value_expr in zip(paths, ("if(id = 7, -1, id)", "id")):
        spark.range(100_000).selectExpr("id", f"{value_expr} AS n").write.parquet(path)
    assert (
        sum(
            count_shuffled_rows(
                diff_values(*map(spark.read.parquet, paths), ["id"]), "_column0"
            )
        )
        < 100
    )
    main(["compare", *paths, f"{tmp_path}/out", "--keys", "id"])
    assert rows(TableStore(spark, f"{tmp_path}/out").read("differences")) == [
        (7, "changed", "n", "-1", "7")
    ]
