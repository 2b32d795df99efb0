"""Tests for the state retained by stateful streams, read back from Spark's state store."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import calls, enrolments
from tallyhouse.streaming.amendments import unpack_versions
from tallyhouse.streaming.runner import StatefulStep, read_feed, start_stream
from tests.support import make_arrow_table, make_df, rows

START_TIME = datetime(2020, 3, 2)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def records():
    return Catalog(
        {"course_subjects": make_df("course_id bigint, code string", [(7, "INFX1000")])}
    )


def stream(
    store: TableStore, table: str, batches: list[list[dict]], step: StatefulStep
) -> None:
    landing_dir = Path(store.root).with_name("landing")
    landing_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table(table, batch), landing_dir / f"{batch_id:02d}.parquet"
        )
    start_stream(
        read_feed(store.spark, str(landing_dir), table, files_per_batch=1), store, step
    ).awaitTermination()
    assert store.snapshot().version == len(batches)


def read_operator_states(store: TableStore) -> list[list[Row]]:
    """Return each operator's state rows, starting with the operator closest to the source."""
    checkpoint_dir = Path(store.root, "_progress")
    reader = store.spark.read.format("statestore")
    operator_ids = sorted(
        (int(path.name) for path in (checkpoint_dir / "state").iterdir()), reverse=True
    )
    return [
        reader.load(str(checkpoint_dir), operatorId=operator_id).collect()
        for operator_id in operator_ids
    ]


def entry(entry_id: int, student_id: int | None, mark: int | None) -> dict:
    recorded_at = START_TIME + timedelta(microseconds=entry_id)
    return {
        "entry_id": entry_id,
        "student_id": student_id,
        "course_id": 7,
        "recorded_at": recorded_at,
        "mark": mark,
    }


def make_call(call_id: int, verb: str, called_at: datetime = START_TIME) -> dict:
    return {
        "call_id": call_id,
        "called_at": called_at,
        "verb": verb,
        "indicator_code": "A.B",
        "response": "[{},[{}]]",
    }


def test_enrolment_state_keeps_only_latest_version_across_batches(
    store, records, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    versions = [entry(index, 1, 40 + index) for index in range(20)]
    redelivered = [versions[: index + 1] for index in range(20)]
    stream(
        store,
        "course_enrolments",
        redelivered,
        enrolments.update_course_figures(records),
    )
    (state_row,), (_,) = read_operator_states(store)
    assert unpack_versions(state_row.value.groupState.versions)[
        :, [0, 2, 3]
    ].tolist() == [[1, 19, 59]]
    assert rows(enrolments.read_course_figures(store.snapshot())) == [
        (7, "INFX1000", 1, 1, 1, 59, Decimal(1))
    ]


def test_large_course_state_is_sharded_into_bounded_rows_across_partitions(
    spark, store, records
):
    students = [*range(3999), None]
    enrolled = [entry(index, student, None) for index, student in enumerate(students)]
    marked = [
        entry(4000 + index, student, index % 100)
        for index, student in enumerate(students)
    ]
    stream(
        store,
        "course_enrolments",
        [enrolled, marked],
        enrolments.update_course_figures(records, 50),
    )
    state_rows, _ = read_operator_states(store)
    sizes = [len(unpack_versions(row.value.groupState.versions)) for row in state_rows]
    assert (sum(sizes), max(sizes)) == (4000, 50)
    assert len({row.partition_id for row in state_rows}) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    course_stats = rows(enrolments.read_course_figures(store.snapshot()))
    assert course_stats == [(7, "INFX1000", 4000, 4000, 2000, 0, Decimal("0.5"))]


def test_indicator_state_deduplicates_calls_and_drops_stale_summaries(store, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    log = [
        make_call(index, "delete" if index % 3 == 2 else "import")
        for index in range(20)
    ]
    stream(
        store,
        "indicator_calls",
        [log[: index + 1] for index in range(20)],
        calls.track_collections(10**8),
    )
    (_,), (root,) = read_operator_states(store)
    assert [slot.n_events for slot in root.value if slot] == [20]
    assert rows(calls.read_collection_states(store.snapshot())) == [
        ("A.B", True, 7, 6, 18)
    ]


def test_call_order_is_preserved_for_widely_spaced_and_out_of_range_timestamps(store):
    years = (1, 1800, 1969, 2020, 2021, 2500, 3000, 9999)
    verbs = (
        "import",
        "delete",
        "import",
        "import",
        "delete",
        "delete",
        "import",
        "import",
    )
    log = [
        make_call(-year, verb, datetime(year, 6, 1)) for year, verb in zip(years, verbs)
    ]
    stream(store, "indicator_calls", [log[1::2], log[::2]], calls.track_collections())
    assert rows(calls.read_collection_states(store.snapshot())) == [
        ("A.B", True, 3, 2, -3000)
    ]


def test_streams_do_not_use_current_timestamp(spark, tmp_path, records):
    steps = calls.track_collections(), enrolments.update_course_figures(records)
    for table, step in zip(("indicator_calls", "course_enrolments"), steps):
        plan = (
            step.aggregate(read_feed(spark, str(tmp_path), table))
            ._jdf.queryExecution()
            .analyzed()
        )
        assert "current_timestamp" not in plan.toString()


def test_small_courses_share_state_rows_and_keep_separate_stats(store, records):
    courses = [None, *range(-1000, 1000)]
    initial = [
        entry(index, 1, 0) | {"course_id": course}
        for index, course in enumerate(courses)
    ]
    amended = [
        entry(5000 + index, 1, index % 101) | {"course_id": course}
        for index, course in enumerate(courses)
    ]
    stream(
        store,
        "course_enrolments",
        [initial, amended],
        enrolments.update_course_figures(records),
    )
    state_rows, _ = read_operator_states(store)
    assert len(state_rows) < len(courses) / 10
    course_stats = enrolments.read_course_figures(store.snapshot()).select(
        "course_id", "n_students", "min_mark"
    )
    assert set(rows(course_stats)) == {
        (course, 1, index % 101) for index, course in enumerate(courses)
    }
