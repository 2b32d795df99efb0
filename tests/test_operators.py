"""Tests for the relational operators, covering edge cases and comparing with brute-force results."""

from __future__ import annotations

from decimal import Decimal
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import (
    aggregates,
    columns,
    joins,
    merge,
    nesting,
    numbering,
    profile,
    ranking,
)
from tallyhouse.sources.schemas import as_struct
from tests.support import to_multiset, make_df, rows

NAN = float("nan")


def test_keep_columns_preserves_input_order_and_ignores_missing_columns():
    df = make_df("a int, `b.c` int, d int")
    assert columns.keep_columns(df, ["d", "x", "b.c"]).columns == ["b.c", "d"]
    assert columns.move_key_first(df, "d").columns == ["d", "a", "b.c"]


def test_drop_zero_keeps_missing_values_and_drop_missing_removes_them():
    df = make_df("id int, x double", enumerate([0.0, -0.0, 5.0, None, NAN]))
    assert rows(columns.drop_zero(df, "x").select("id")) == [(2,), (3,), (4,)]
    assert rows(columns.drop_missing(df, "x").select("id")) == [(2,)]
    assert rows(columns.drop_missing(df, "x", keep_zero=True).select("id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_minmax_scale_skips_missing_values_and_returns_null_for_constant_column():
    def scale_values(values):
        return [
            x
            for (x,) in rows(
                columns.minmax_scale(make_df("x double", zip(values)), "x")
            )
        ]

    assert scale_values([1.0, 2.0, 4.0, None, NAN]) == [
        0.0,
        1 / 3 * 100,
        100.0,
        None,
        None,
    ]
    assert scale_values([3.0, 3.0]) == [None, None]


def test_explode_delimited_keeps_empty_tokens_and_treats_separator_as_literal():
    tokens = columns.explode_delimited(
        make_df("id int, x string", [(1, "a| b|"), (2, ""), (3, None)]), "x", "|"
    )
    assert rows(tokens) == [(1, "a"), (1, " b"), (1, ""), (2, ""), (3, None)]


def test_conform_to_schema_fills_only_missing_columns_and_rejects_unknown_columns():
    schema = as_struct("a bigint, b boolean, c boolean, d date")
    defaults = {"b": False, "c": True}
    conformed = columns.conform_to_schema(
        make_df("b string, a string", [(None, "7")]), schema, defaults
    )
    assert rows(conformed) == [(7, None, True, None)]
    with pytest.raises(ValueError):
        columns.conform_to_schema(make_df("z int"), schema)


def test_natural_join_matches_null_keys_only_when_null_safe():
    left = make_df("a int, k string", [(1, None), (2, "")])
    right = make_df("k string, b int", [(None, 3), ("", 4)])
    assert to_multiset(joins.natural_join(left, right)) == to_multiset([("", 2, 4)])
    assert to_multiset(joins.natural_join(left, right, null_safe=True)) == to_multiset(
        [("", 2, 4), (None, 1, 3)]
    )
    with pytest.raises(ValueError):
        joins.natural_join(left.drop("k"), right)


def test_lookup_first_returns_first_match_per_request():
    table = make_df(
        "k string, pos int, v string",
        [("a", 2, "late"), ("a", 1, None), (None, 0, "never")],
    )
    requests = make_df(
        "k string, request int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    assert to_multiset(
        joins.lookup_first(table, requests, ["k"], "pos")
    ) == to_multiset([("a", 1, 1, None), ("a", 2, 1, None)])


def test_find_entities_with_all_items_requires_same_period():
    records = [
        (1, 1, "a"),
        (1, 1, "b"),
        (1, 2, "a"),
        (1, 2, "b"),
        (2, 1, "a"),
        (2, 2, "b"),
        (3, 1, "a"),
        (3, 1, "a"),
    ]
    df = make_df("who int, term int, item string", records)
    assert rows(
        joins.find_entities_with_all_items(df, "who", "term", "item", ["a", "b", "a"])
    ) == [(1,)]


@pytest.mark.parametrize("required", [[], [1], [1, 1, 2], [0, 1, 2, None], [9]])
def test_relational_divide_returns_keys_with_all_required_rows(required):
    rng = Random(3)
    dividend = [(rng.randrange(12), rng.choice([0, 1, 2, None])) for _ in range(60)]
    expected = {
        (key,)
        for key, _ in dividend
        if all((key, item) in dividend for item in required)
    }
    quotient = joins.relational_divide(
        make_df("k int, item int", dividend), make_df("item int", zip(required)), ["k"]
    )
    assert to_multiset(quotient) == to_multiset(expected)


def test_self_join_returns_all_pairs_when_large_group_is_tiled():
    groups = {0: range(40), 1: range(3), 2: range(1)}
    df = make_df(
        "g int, m int",
        [(group, member) for group, members in groups.items() for member in members],
    )
    pairs = joins.self_join_within_group(df, ["g"], "m", tile=6).select(
        "g", "a.m", "b.m"
    )
    assert to_multiset(pairs) == to_multiset(
        (group, *pair)
        for group, members in groups.items()
        for pair in combinations(members, 2)
    )


def test_value_shares_skips_nulls_and_applies_weights():
    df = make_df("x string, n int", [("a", 1), ("b", 10), ("b", 5), (None, 99)])
    shares = aggregates.value_shares(df, "x", weight="n")
    assert to_multiset(shares) == to_multiset(
        [("a", 1, Decimal("6.3")), ("b", 15, Decimal("93.8"))]
    )


def test_cohort_share_counts_distinct_members():
    members = [(1, 1, True), (1, 1, True), (1, 2, None), (1, 3, False), (1, None, True)]
    df = make_df("g int, m int, abroad boolean", members)
    assert rows(aggregates.cohort_share(df, ["g"], "m", F.col("abroad"))) == [
        (1, 3, 1, 33)
    ]


def test_success_rate_is_zero_without_successes_and_null_without_attempts():
    df = make_df("g int, mark int", [(1, 10), (2, None)])
    rates = aggregates.success_rate(
        df, ["g"], F.col("mark").isNotNull(), F.col("mark") >= 50
    )
    assert to_multiset(rates) == to_multiset(
        [(1, 1, 0, Decimal("0.00")), (2, 0, 0, None)]
    )


def test_count_distinct_members_matches_set_union_size():
    rng = Random(5)
    links = {(rng.randrange(10), rng.randrange(9)) for _ in range(25)}
    members = {(rng.randrange(8), rng.randrange(30)) for _ in range(50)} | {
        (0, member) for member in range(20)
    }
    members_by_owner = {
        owner: {m for g, m in members if (owner, g) in links} for owner, _ in links
    }
    inputs = make_df("o int, g int", links), make_df("g int, m int", members)
    counts = aggregates.count_distinct_members(*inputs, "o", "g", "m", "n")
    assert dict(rows(counts)) == {
        owner: len(member_ids)
        for owner, member_ids in members_by_owner.items()
        if member_ids
    }


@pytest.mark.parametrize("keys", [[], ["g"]])
def test_top_k_and_argmax_include_all_ties(keys):
    rng = Random(7)
    scores = [
        (index, rng.choice([1, 2, None]), rng.choice([None, *range(12)]))
        for index in range(60)
    ]

    def compute_rank(row):
        group_scores = [
            score
            for _, group, score in scores
            if score is not None and (not keys or group == row[1])
        ]
        return 1 + sum(score > row[2] for score in group_scores)

    ranked = [(*row, compute_rank(row)) for row in scores if row[2] is not None]
    df = make_df("id int, g int, score int", scores).repartition(3)
    assert to_multiset(ranking.top_k_with_ties(df, "score", 5, keys)) == to_multiset(
        row for row in ranked if row[3] <= 5
    )
    assert to_multiset(ranking.argmax_rows(df, keys, "score")) == to_multiset(
        row[:3] for row in ranked if row[3] == 1
    )


@pytest.mark.parametrize(
    ("spec", "expected"), [(None, [0, 1, 2, 3]), ("3", [1, 3, 0]), ("-3", [0, 2, 1])]
)
def test_top_or_bottom_n_breaks_ties_by_source_order_in_both_directions(spec, expected):
    df = make_df("pos int, x int", [(3, 9), (2, 1), (1, 9), (0, 1)])
    assert [
        pos for pos, _ in rows(ranking.top_or_bottom_n(df, "x", spec, ["pos"]))
    ] == expected


@pytest.mark.parametrize("k", [3, 50])
def test_top_k_rows_are_numbered_in_order_even_with_fewer_than_k_rows(
    spark, configure, k
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    top_rows = ranking.top_k_rows(
        spark.range(0, 20, numPartitions=4), [F.desc("id")], k
    )
    assert rows(top_rows) == list(enumerate(range(19, -1, -1), start=1))[:k]


def test_sort_by_spec_returns_numbered_rows_in_order():
    df = make_df(
        "id int, a int, b string",
        [(1, 1, "b"), (2, None, "a"), (3, 2, "a"), (5, 1, "B"), (4, 1, "B")],
    )
    ordered = ranking.sort_by_spec(df, "-a,b", ["a", "b"], tie_break="id")
    assert [row[:2] for row in rows(ordered)] == [
        (1, 3),
        (2, 4),
        (3, 5),
        (4, 1),
        (5, 2),
    ]


def test_row_numbers_and_prefix_sums_continue_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    df = spark.range(1000).repartition(3)
    numbered = numbering.with_row_number(df, [F.desc("id")], "n", after=10)
    assert len(numbered.inputFiles()) == 7
    assert sorted(rows(numbered)) == [
        (11 + index, 999 - index) for index in range(1000)
    ]
    prefix_sums = numbering.with_exclusive_prefix_sum(
        df, ["id"], F.col("id") % 3, "before"
    )
    assert [total for _, total in sorted(rows(prefix_sums))] == list(
        accumulate((n % 3 for n in range(999)), initial=0)
    )


def test_assign_ids_returns_no_rows_for_empty_input():
    assert rows(merge.assign_ids(make_df("x int"), ["x"])) == []


def test_merge_latest_replaces_entire_row_with_latest_version():
    target = make_df(
        "k int, at int, v string", [(1, 1, "old"), (2, 1, "kept"), (3, 5, "newer")]
    )
    batch = make_df(
        "k int, at int, v string",
        [(1, 2, None), (1, 2, None), (3, 4, "late"), (4, 1, "new")],
    )
    assert to_multiset(merge.merge_latest(target, batch, ["k"], ["at"])) == to_multiset(
        [
            (1, 2, None, "updated"),
            (2, 1, "kept", "kept"),
            (3, 5, "newer", "updated"),
            (4, 1, "new", "inserted"),
        ]
    )


def test_insert_if_absent_deduplicates_keys_and_is_idempotent():
    target = make_df("k int, at int", [(1, 9)])
    batch = make_df("k int, at int", [(1, 0), (2, 3), (2, 2)])
    merged = merge.insert_if_absent(target, batch, ["k"], ["at"])
    assert (
        to_multiset(merged)
        == to_multiset(merge.insert_if_absent(merged, batch, ["k"], ["at"]))
        == to_multiset([(1, 9), (2, 2)])
    )


def test_nest_and_unnest_json_round_trip():
    records = [(1, "b", 1), (1, None, 2), (1, "b", 1), (2, 'é"\n', None)]
    nested = nesting.nest_json(
        make_df("k int, s string, n int", records), ["k"], ["s", "n"], "packed"
    )
    assert dict(rows(nested))[1] == '[{"s":null,"n":2},{"s":"b","n":1},{"s":"b","n":1}]'
    assert to_multiset(
        nesting.unnest_json(nested, "packed", "s string, n int")
    ) == to_multiset(records)


def test_profiling_handles_empty_tables_and_missing_values():
    df = make_df("x double, n int", [(1.0, 3), (5.0, 1), (NAN, 2)])
    assert rows(profile.summarize(df, ["x"], weight="n")) == [
        ("x", 6, 4, 1.0, 5.0, 2.0)
    ]
    assert rows(profile.summarize(df.limit(0), ["x"])) == [
        ("x", 0, 0, None, None, None)
    ]
    tables = {
        "empty": make_df("a int"),
        "texts": make_df("s string", [("",), (None,), (None,)]),
    }
    assert to_multiset(profile.profile_columns(tables)) == to_multiset(
        [("empty", "a", 0, 0, 0), ("texts", "s", 3, 2, 1)]
    )
    assert to_multiset(profile.profile_tables(tables)) == to_multiset(
        [("empty", 1, 0, 0), ("texts", 1, 3, 2)]
    )
