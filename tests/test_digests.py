"""Test that digest-based comparison, which shuffles only mismatched buckets, returns the symmetric difference."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tallyhouse.sources.store import TableStore
from tests.support import to_multiset, rows


def test_compare_command_reports_excess_and_missing_rows(spark, tmp_path):
    for start in (0, 1):
        spark.range(start, start + 9).write.parquet(f"{tmp_path}/{start}")
    main(["compare", f"{tmp_path}/0", f"{tmp_path}/1", f"{tmp_path}/out"])
    assert to_multiset(
        TableStore(spark, f"{tmp_path}/out").read("differences")
    ) == to_multiset([(0, "excess"), (9, "missing")])
