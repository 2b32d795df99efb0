"""Streaming results match batch results despite out-of-order rows, duplicates and job crashes."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.indicators.calls import (
    get_first_imports,
    get_import_attempts,
    observations,
    filter_successful_imports,
)
from tallyhouse.plans.university.records import HELPER_VIEWS
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.files import Folder
from tallyhouse.sources.store import Snapshot, TableStore
from tallyhouse.streaming import calls, enrolments
from tallyhouse.streaming.runner import read_feed, start_stream
from tests.messy import (
    generate_call_log,
    generate_enrolment_feed,
    deduplicate_and_sort_calls,
    generate_university_tables,
)
from tests.support import make_arrow_table, to_multiset, make_df, rows

CALLS = generate_call_log(Random(8))
ENTRIES = generate_enrolment_feed(Random(9), 900, n_students=5, n_courses=92)


@pytest.fixture
def run_with_crashes(spark, tmp_path: Path, monkeypatch):
    """Stream rows in three micro-batches. The second crashes before its commit, then after its commit on retry."""

    def run(table: str, input_rows: list[dict], step) -> Snapshot:
        shuffled = Random(1).sample(input_rows, len(input_rows))
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for batch in range(3):
            pq.write_table(
                make_arrow_table(table, shuffled[batch::3]),
                landing_dir / f"{batch}.parquet",
            )
        store = TableStore(spark, str(tmp_path / "store"))
        original_publish = Folder.publish_text
        commit_outcomes = iter(["fine", "crash before", "crash after", "fine"])

        def publish_with_failures(*args) -> None:
            outcome = next(commit_outcomes)
            if outcome != "crash before":
                original_publish(*args)
            if outcome != "fine":
                raise InterruptedError(outcome)

        monkeypatch.setattr(Folder, "publish_text", publish_with_failures)
        feed = read_feed(spark, str(landing_dir), table, files_per_batch=1)
        for outcome in ("crash before", "crash after"):
            with pytest.raises(StreamingQueryException, match=outcome):
                start_stream(feed, store, step).awaitTermination()
        start_stream(feed, store, step).awaitTermination()
        assert store.snapshot().version == 3
        return store.snapshot()

    return run


@pytest.fixture(scope="module")
def records():
    tables = generate_university_tables(Random(10))
    return Catalog(
        {name: make_df(name, table_rows) for name, table_rows in tables.items()}
    ).extended(HELPER_VIEWS)


def get_latest_entries() -> list[dict]:
    sorted_entries = sorted(
        ENTRIES, key=lambda entry: (entry["recorded_at"], entry["entry_id"])
    )
    return list(
        {
            (entry["student_id"], entry["course_id"]): entry for entry in sorted_entries
        }.values()
    )


def test_keeps_earliest_import_regardless_of_arrival_order(run_with_crashes):
    result = calls.read_collection_entries(
        run_with_crashes("indicator_calls", CALLS, calls.import_collections)
    )
    assert to_multiset(result) == to_multiset(
        observations(get_first_imports(make_df("indicator_calls", CALLS))).select(
            *result.columns
        )
    )


@pytest.mark.parametrize("span", [600, 10**6])
def test_collection_states(run_with_crashes, span):
    successful_ids = {
        row.call_id
        for row in filter_successful_imports(
            get_import_attempts(make_df("indicator_calls", CALLS))
        ).collect()
    }
    active_imports = {}
    create_counts = Counter()
    delete_counts = Counter()
    for call in deduplicate_and_sort_calls(CALLS):
        code = call["indicator_code"]
        if call["call_id"] in successful_ids and code not in active_imports:
            active_imports[code] = call["call_id"]
            create_counts[code] += 1
        elif call["verb"] == "delete" and code in active_imports:
            del active_imports[code]
            delete_counts[code] += 1
    result = calls.read_collection_states(
        run_with_crashes("indicator_calls", CALLS, calls.track_collections(span))
    )
    assert to_multiset(result) == to_multiset(
        (
            code,
            code in active_imports,
            create_counts[code],
            delete_counts[code],
            active_imports.get(code),
        )
        for code in create_counts
    )


def test_hourly_call_counts(run_with_crashes, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    codes_by_hour_and_verb = defaultdict(list)
    for call in deduplicate_and_sort_calls(CALLS):
        codes_by_hour_and_verb[
            call["called_at"].replace(minute=0, second=0, microsecond=0), call["verb"]
        ].append(call["indicator_code"])
    result = calls.read_call_counts(
        run_with_crashes("indicator_calls", CALLS, calls.count_calls)
    )
    assert to_multiset(result) == to_multiset(
        (*key, len(codes), len(set(codes) - {None}))
        for key, codes in codes_by_hour_and_verb.items()
    )


def test_enrolment_upserts(run_with_crashes):
    result = enrolments.read_enrolments(
        run_with_crashes("course_enrolments", ENTRIES, enrolments.upsert_enrolments)
    )
    assert to_multiset(result) == to_multiset(
        tuple(entry[name] for name in result.columns) for entry in get_latest_entries()
    )


@pytest.mark.parametrize("block", [2, 8192])
def test_amendments_retract_previous_values_from_aggregates(
    run_with_crashes, records, block
):
    marks_by_course = defaultdict(list)
    subject_codes = dict(rows(records.course_subjects.select("course_id", "code")))
    for entry in get_latest_entries():
        marks_by_course[entry["course_id"]].append(entry["mark"])

    def compute_expected_figures(course_id: int, marks: list) -> tuple:
        valid_marks = [mark for mark in marks if mark in range(101)]
        pass_count = sum(mark >= 50 for mark in valid_marks)
        pass_rate = (
            (Decimal(pass_count) / len(valid_marks)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            if valid_marks
            else None
        )
        return (
            course_id,
            subject_codes.get(course_id),
            len(marks),
            len(valid_marks),
            pass_count,
            min(valid_marks, default=None),
            pass_rate,
        )

    snapshot = run_with_crashes(
        "course_enrolments", ENTRIES, enrolments.update_course_figures(records, block)
    )
    assert to_multiset(enrolments.read_course_figures(snapshot)) == to_multiset(
        compute_expected_figures(*item) for item in marks_by_course.items()
    )


@pytest.mark.parametrize("table", ["indicator_calls", "course_enrolments"])
def test_batch_updates_only_its_keys_regardless_of_state_size(
    spark, tmp_path, records, table
):
    """Each batch has 50 new keys spread across the key range of earlier batches."""
    is_call_log = table == "indicator_calls"
    keys = Random(0).sample(range(150), 150)
    landing_dir = tmp_path / "landing"
    store = TableStore(spark, str(tmp_path / "store"))
    landing_dir.mkdir()
    for batch in range(3):
        batch_keys = keys[batch::3]
        imports = [
            CALLS[0]
            | {"verb": "import", "indicator_code": str(key), "response": "[{},[{}]]"}
            for key in batch_keys
        ]
        entries = [
            ENTRIES[0] | {"student_id": key, "course_id": key} for key in batch_keys
        ]
        pq.write_table(
            make_arrow_table(table, imports if is_call_log else entries),
            landing_dir / f"{batch}.parquet",
        )
    step = (
        calls.track_collections()
        if is_call_log
        else enrolments.update_course_figures(records)
    )
    query = start_stream(
        read_feed(spark, str(landing_dir), table, files_per_batch=1), store, step
    )
    query.awaitTermination()
    operators_by_batch = [progress.stateOperators for progress in query.recentProgress]
    state_metrics = [
        {(operator.numRowsUpdated, operator.numRowsTotal) for operator in operators}
        for operators in operators_by_batch
    ]
    assert state_metrics == [{(50, 50)}, {(50, 100)}, {(50, 150)}]
    part_paths = store.snapshot().paths(
        (calls.STATES if is_call_log else enrolments.COURSE_FIGURES).name
    )
    assert [spark.read.parquet(path).count() for path in part_paths] == [50] * 3
