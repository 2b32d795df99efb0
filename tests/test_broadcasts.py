"""Test that lookups replicated per salt are never broadcast, which would use many times the memory Spark budgets."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.plans.quality import queries as quality
from tallyhouse.plans.university import explore
from tallyhouse.plans.university.publishing import register_report_views
from tallyhouse.plans.university.queries import report_sizes
from tallyhouse.plans.university.records import open_records
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming import enrolments
from tests.support import make_arrow_table
from tests.test_consistency import EXTRACTS
from tests.test_plans import plan


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("extracts")
    for name, records in EXTRACTS.items():
        pq.write_table(make_arrow_table(name, records), path / f"{name}.parquet")
    return str(path)


def broadcasts_copies(df: DataFrame) -> bool:
    """Return whether the plan broadcasts the replicated (right) side of a salted join."""
    return bool(re.search(r"BroadcastHashJoin \[[^\]]*_salt.*BuildRight", plan(df)))


def test_lookup_is_shuffled_when_salting_exceeds_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    joined_df = join_lookup(spark.range(100_000), spark.range(1000), "id", "left_semi")
    assert "Broadcast" not in plan(joined_df)
    assert joined_df.count() == 1000


def test_no_salted_broadcast_in_team_taught_subjects(spark, folder):
    assert not broadcasts_copies(explore.team_taught_subjects(spark, folder))


def test_no_salted_broadcast_in_semester_function_checks(spark, folder):
    assert not broadcasts_copies(quality.semester_function_checks(spark, folder))


def test_no_salted_broadcast_in_report_views(spark, folder):
    views = register_report_views(open_records(spark, folder))
    assert [name for name, view in views.items() if broadcasts_copies(view)] == []


def test_no_salted_broadcast_in_published_reports(spark, folder):
    report_names = [row.report for row in report_sizes(spark, folder).collect()]
    assert [broadcasts_copies(spark.table(name)) for name in report_names] == [
        False
    ] * 12


def test_no_salted_broadcast_in_semester_checks(spark, folder):
    assert not broadcasts_copies(quality.semester_checks(spark, folder))


def test_no_salted_broadcast_in_active_program_enrolments(spark, folder):
    assert not broadcasts_copies(explore.active_program_enrolments(spark, folder))


def test_no_salted_broadcast_in_micro_batch_validation(
    spark, folder, tmp_path, monkeypatch
):
    records = open_records(spark, folder)
    captured_dfs = []
    monkeypatch.setattr(
        enrolments, "materialize", lambda df: captured_dfs.append(df) or df
    )
    with TableStore(spark, str(tmp_path)).transaction() as transaction:
        enrolments.screen_entries(records, transaction, records.course_enrolments)
    assert list(map(broadcasts_copies, captured_dfs)) == [False]
