"""Tests for university report boundary conditions and published output."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from tallyhouse.plans.university import duckdb_sql, reports
from tallyhouse.plans.university.publishing import (
    STANDARD_REPORTS,
    run_reports,
)
from tallyhouse.plans.university.records import HELPER_VIEWS
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.store import TableStore
from tests.support import assert_matches_sql, data_dir, make_df, rows


def records(**tables: list) -> Catalog:
    return Catalog(
        {name: make_df(name, table_rows) for name, table_rows in tables.items()}
    ).extended(HELPER_VIEWS)


def make_enrolment_entries(marks: dict[tuple[int, int], int | None]) -> list[dict]:
    return [
        dict(
            entry_id=entry_id,
            student_id=student_id,
            course_id=course_id,
            mark=mark,
            recorded_at=datetime(2011, 7, 1),
        )
        for entry_id, ((student_id, course_id), mark) in enumerate(marks.items())
    ]


def make_single_semester_catalog(marks_by_student: list[list[int]]) -> Catalog:
    marks = {
        (student_id, course_id): mark
        for student_id, student_marks in enumerate(marks_by_student)
        for course_id, mark in enumerate(student_marks)
    }
    return records(
        semesters=[(1, 2011, "S1", "First 2011")],
        subjects=[
            (subject_id, f"SUBJ000{subject_id}", "Subject") for subject_id in range(4)
        ],
        courses=[(course_id, course_id, 1) for course_id in range(4)],
        people=[
            {"person_id": student_id, "campus_no": 31300 + student_id}
            for student_id in range(len(marks_by_student))
        ],
        course_enrolments=make_enrolment_entries(marks),
    )


def test_intake_standing_boundaries():
    catalog = make_single_semester_catalog(
        [[49], [49, 0], [50, 49], [50, 50, 49], [None, 101]]
    )
    standings = sorted(rows(reports.intake_standing(catalog, 2011, "S1", "313")))
    assert [standing for _, _, standing in standings] == [
        "Referral",
        "Probation",
        "Referral",
        "Good",
    ]


def test_top_students_sorts_descending_and_includes_ties_at_cutoff():
    catalog = make_single_semester_catalog(
        [[80, 80, 81], [100, 100, 100], [81, 80, 80], [70, 70, 70], [100, 100]]
    )
    top_students = rows(reports.top_students(catalog, 2011, "S1", k=2))
    assert [mean for _, _, mean in top_students] == [
        Decimal("100.00"),
        Decimal("80.33"),
        Decimal("80.33"),
    ]


def test_best_minimum_excludes_course_with_exactly_twenty_marks():
    catalog = make_single_semester_catalog([[90, 60]] * 20 + [[None, 60]])
    assert rows(reports.best_minimum(catalog)) == [
        ("SUBJ0001", "Subject", "First 2011")
    ]


def test_cohort_share_is_truncated_before_comparison():
    intl_counts = {"0709": 709, "0710": 710, "0300": 300, "0299": 299}
    members = [
        (n_intl, student_id)
        for n_intl in intl_counts.values()
        for student_id in range(1000 - n_intl, 2000 - n_intl)
    ]
    catalog = records(
        programs=[(n_intl, code, "Program") for code, n_intl in intl_counts.items()],
        people=[
            {"person_id": student_id, "stype": "intl"} for student_id in range(1000)
        ],
        program_enrolments=[
            (enrolment_id, student_id, 1, program_id)
            for enrolment_id, (program_id, student_id) in enumerate(members)
        ],
    )
    assert {code for code, _ in rows(reports.cohort_programs(catalog))} == {
        "0709",
        "0300",
    }


def test_teachers_of_raises_for_ambiguous_name_and_returns_empty_for_unknown_name():
    catalog = records(
        people=[
            {"person_id": person_id, "full_name": "Kim", "is_student": True}
            for person_id in (1, 2)
        ],
        course_enrolments=make_enrolment_entries({(1, 1): None}),
        course_staff=[(1, 2, "Tutor")],
    )
    assert rows(reports.teachers_of(catalog, "Nobody")) == []
    with pytest.raises(Exception, match="Several students are named Kim"):
        reports.teachers_of(catalog, "Kim").collect()


def test_pass_rates_distinguish_zero_from_null_and_use_highest_course_rate():
    catalog = records(
        semesters=[(1, 2003, "S1"), (2, 2003, "S2"), (3, 2020, "S1")],
        subjects=[(1, "INFX9001", "Regular"), (2, "INFX9002", "Misses a term")],
        courses=[(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 2, 1)],
        course_enrolments=make_enrolment_entries(
            {(0, 1): 10, (0, 2): None, (0, 3): 10, (0, 5): 90}
            | {(n, 4): 50 if n < 23 else 0 for n in range(40)}
        ),
    )
    assert rows(reports.pass_rates(catalog, "INFX90", (2003, 2012))) == [
        ("INFX9001", "Regular", "03", Decimal("0.00"), None),
        ("INFX9001", "Regular", "20", Decimal("0.58"), None),
    ]
    no_required_semesters_df = reports.pass_rates(catalog, "INFX90", (1990, 1991))
    assert [row.code for row in no_required_semesters_df.collect()] == [
        "INFX9001",
        "INFX9001",
        "INFX9002",
    ]


def test_reports_are_readable_from_store_and_sql_after_rerun(spark, tmp_path):
    selected_reports = {"q4": STANDARD_REPORTS["q4"]}
    run_reports(spark, data_dir("sf0.001"), str(tmp_path), selected_reports)
    run_reports(spark, data_dir("sf0.01"), str(tmp_path), selected_reports)
    for report_df in (
        TableStore(spark, str(tmp_path)).read("q4"),
        spark.sql("SELECT * FROM q4"),
    ):
        assert_matches_sql(report_df, duckdb_sql.COHORT_PROGRAMS, data_dir("sf0.01"))
