"""Test reports, analyses and audits on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyhouse.operators.aggregates import filter_parents_by_thresholds
from tallyhouse.plans.films.casts import profile_list_columns
from tallyhouse.plans.films.preparation import FilmTables
from tallyhouse.plans.indicators.revisions import find_pending_revisions
from tallyhouse.plans.quality import audits, cross_checks
from tallyhouse.plans.university import reports
from tests.support import to_multiset, make_df, rows
from tests.test_university import make_enrolment_entries, records

START_DATE = date(2001, 1, 1)


def make_room(room_no: str | None, room_type: str, capacity: int) -> dict:
    return {
        "room_no": room_no,
        "room_name": f"Room {room_no}",
        "room_type": room_type,
        "capacity": capacity,
    }


def role(unit: str, is_primary: bool = True, ended: date | None = None) -> dict:
    return {
        "unit_code": unit,
        "role_name": "Dean",
        "is_primary": is_primary,
        "start_date": START_DATE,
        "end_date": ended,
    }


def make_variation(
    code: str, external_equivalent: str, variation_type: str = "exemption"
) -> dict:
    return {
        "subject_code": code,
        "vtype": variation_type,
        "ext_equiv": external_equivalent,
    }


@pytest.fixture(scope="module")
def campus():
    """Build university records with three students and three staff members.

    Ann (1) and Bo (2) are international and Cy (3) is local. Di (4) and Ed (5) teach, and Flo (6) doesn't.
    """
    students = [(1, "Ann", "intl"), (2, "Bo", "intl"), (3, "Cy", "local")]
    staff = [
        (4, "Di", [role("F", ended=START_DATE)] * 2),
        (5, "Ed", [role("F", False), role("S")]),
        (6, "Flo", [role("F")]),
    ]
    # Ann's mark in course 1 is updated from 40 to 80.
    entries = [(1, 1, 40, 1), (1, 1, 80, 6), (1, 2, 50, 2), (1, 3, 70, 9)]
    entries += [(2, 1, 30, 4), (2, 3, 60, None), (3, 1, None, None)]
    rooms = [make_room("L1", "Laboratory", 2)] * 2 + [
        make_room("T1", "Theatre", 1),
        make_room(None, "Laboratory", -5),
    ]
    exemptions = [
        make_variation("BASE1000", "even"),
        make_variation("NEXT2000", "even"),
        make_variation("NEXT2000", "odd"),
    ]
    return records(
        semesters=[
            (1, 2010, "S1", "Early", date(2010, 3, 1)),
            (2, 2011, "S2", "Late", date(2011, 8, 1)),
        ],
        orgunits=[
            ("F", "Faculty", "F", "Faculty", ["S"]),
            ("S", "School", "S", "School", ["F"]),
            ("C", "Centre", "C", None, ["S"]),
        ],
        programs=[(1, "0001", "Arts", 12, "F"), (2, "0002", "Laws", -1, "C")],
        subjects=[
            (1, "BASE1000", "Base", 6),
            (2, "NEXT2000", "Next", 3, None, None, None, "Needs BASE1000"),
        ],
        courses=[
            (1, 1, 1, None, rooms),
            (2, 2, 1, None, [make_room("L2", "Laboratory", 1)]),
            (3, 2, 2),
        ],
        course_staff=[
            (1, 4, "Convenor"),
            (1, 4, "Tutor"),
            (2, 4, "Tutor"),
            (3, 4, "Tutor"),
            (3, 5, "Tutor"),
        ],
        people=[
            dict(
                person_id=n,
                campus_no=100 + n,
                full_name=name,
                stype=student_type,
                is_student=True,
            )
            for n, name, student_type in students
        ]
        + [
            dict(person_id=n, full_name=name, is_staff=True, affiliations=roles)
            for n, name, roles in staff
        ],
        course_enrolments=[
            (n, student_id, course_id, mark, None, rating, datetime(2011, 12, 1 + n))
            for n, (student_id, course_id, mark, rating) in enumerate(entries)
        ],
        program_enrolments=[
            (1, 1, 1, 1, None, None, exemptions),
            (2, 1, 2, 1),
            (
                3,
                2,
                1,
                2,
                None,
                None,
                [make_variation("BASE1000", "odd", "advstanding")],
            ),
            (4, 3, 1, 1, None, [{"stream_name": "Chemistry"}]),
        ],
    )


def test_popular_subjects_require_twenty_offerings_with_twenty_students():
    marks = {
        (student_id, course_id): None
        for course_id in range(40)
        for student_id in range(20)
        if (student_id, course_id) != (0, 0)
    }
    university_records = records(
        subjects=[(0, "EVEN1000", "Nineteen"), (1, "ODDS1000", "Twenty")],
        courses=[(course_id, course_id % 2, 1) for course_id in range(40)],
        course_enrolments=make_enrolment_entries(marks) * 2,
    )
    assert rows(reports.popular_subjects(university_records)) == [("ODDS1000 Twenty",)]


def test_semester_checks_sql_table_function(spark, campus):
    cross_checks.register_semester_checks(campus)
    expected = [
        (1, "Early", 0, 0, "correct"),
        (2, "Late", 1, 0, "too many result tuples"),
    ]
    assert to_multiset(spark.sql("SELECT * FROM semester_checks()")) == to_multiset(
        expected
    )


def test_profile_list_columns():
    # The last value is deliberately truncated.
    cast_lists = [None, "[]", "[{'id': 1}, {'id': 2}]", '[{"id": 3}]', "", "[{'id': 1"]
    tables = FilmTables(
        make_df("movies"),
        make_df("credits", [(1, cast_list, None) for cast_list in cast_lists]),
    )
    assert ("credits.cast_list", 1, 2, 1, 2, 3) in rows(profile_list_columns(tables))


def test_pending_revisions():
    def make_import_call(call_id: int, **values_by_country: int) -> dict:
        records_json = ",".join(
            f'{{"country":{{"value":"{country}"}},"date":"2015","value":{value}}}'
            for country, value in values_by_country.items()
        )
        called_at = datetime(2020, 3, 1 + call_id)
        return dict(
            call_id=call_id,
            called_at=called_at,
            verb="import",
            indicator_code="X",
            response=f"[{{}},[{records_json}]]",
        )

    calls_df = make_df(
        "indicator_calls",
        [
            make_import_call(1, A=1, B=2, C=3),
            make_import_call(2, A=9),
            make_import_call(3, A=1, B=5, D=4),
        ],
    )
    expected = [
        ("B", 2.0, 5.0, "revised"),
        ("C", 3.0, None, "withdrawn"),
        ("D", None, 4.0, "added"),
    ]
    assert to_multiset(
        find_pending_revisions(calls_df).drop("indicator_code", "year")
    ) == to_multiset(expected)
