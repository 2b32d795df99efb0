"""Tests that column profiling returns exact counts using few aggregation groups."""

from __future__ import annotations

from tallyhouse.operators.profile import profile_columns
from tests.support import to_multiset, make_df, rows, count_shuffled_rows


def test_consecutive_integers_are_bucketed_before_shuffle(spark):
    profile = profile_columns({"t": spark.range(0, 64_000, numPartitions=2)})
    assert max(count_shuffled_rows(profile, "place")) == 1000
    assert rows(profile) == [("t", "id", 64_000, 0, 64_000)]


def test_counts_are_exact_for_negative_extreme_and_duplicate_values():
    numbers = [-(2**63), -65, -64, -1, 0, 0, 31, 63, 64, 2**63 - 1, None]
    table = make_df(
        "a bigint, b int, c string", [(n, n and n % 128, str(n)) for n in numbers]
    )
    expected = [("t", "a", 11, 1, 9), ("t", "b", 11, 1, 5), ("t", "c", 11, 0, 10)]
    assert to_multiset(profile_columns({"t": table})) == to_multiset(expected)
