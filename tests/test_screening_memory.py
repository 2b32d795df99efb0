"""Tests that validation broadcasts students, courses and existing entries based on in-memory size, not just file size."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.university.records import open_records
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import enrolments
from tests.support import make_arrow_table, to_multiset
from tests.test_plans import plan

N_IDS = 20_000

# Each table's IDs are well below both thresholds on disk, but take about 1 MB when broadcast.
parametrize_memory_limits = pytest.mark.parametrize(
    ("limit", "fits"), [("300k", False), ("2m", True)]
)


@pytest.fixture
def records(spark, tmp_path: Path) -> Catalog:
    """Create one valid entry per student, plus one with an unknown student and one with an unknown course."""
    pairs = [*((n, n) for n in range(N_IDS)), (N_IDS, 0), (0, N_IDS)]
    tables = {
        "people": [{"person_id": n, "is_student": n < N_IDS} for n in range(N_IDS + 1)],
        "courses": [{"course_id": n} for n in range(N_IDS)],
        "course_enrolments": [
            {
                "entry_id": n,
                "student_id": student,
                "course_id": course,
                "recorded_at": datetime(2013, 5, 17),
            }
            for n, (student, course) in enumerate(pairs)
        ],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            make_arrow_table(name, table_rows),
            tmp_path / f"{name}.parquet",
            compression="zstd",
        )
    return open_records(spark, str(tmp_path))


@parametrize_memory_limits
def test_existing_entries_are_broadcast_only_if_in_memory_size_fits_threshold(
    spark, records, configure, tmp_path, monkeypatch, limit, fits
):
    """The second batch redelivers the entire first batch and adds new entries with interleaved IDs."""
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    store = TableStore(spark, str(tmp_path / "store"))
    feed = records.course_enrolments
    plans = []
    monkeypatch.setattr(
        enrolments, "materialize", lambda df: plans.append(plan(df)) or materialize(df)
    )
    for batch in (feed.where("entry_id % 4 != 1"), feed):
        with store.transaction() as txn:
            enrolments.screen_entries(records, txn, batch)
    assert [
        "BroadcastHashJoin" in line
        for line in plans[1].splitlines()
        if "LeftAnti" in line
    ] == [fits]
    assert to_multiset(store.read("accepted").select("entry_id")) == to_multiset(
        (n,) for n in range(N_IDS)
    )
    quarantined = [(N_IDS, "unknown_student"), (N_IDS + 1, "unknown_course")]
    assert to_multiset(
        store.read("quarantine").select("entry_id", "outcome")
    ) == to_multiset(quarantined)
    counts = [("accepted", N_IDS), ("unknown_student", 1), ("unknown_course", 1)]
    assert to_multiset(enrolments.read_outcome_counts(store.snapshot())) == to_multiset(
        (date(2013, 5, 1), *row) for row in counts
    )
