"""Test constraint enforcement across all tables, using handcrafted extracts that cover every load outcome."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
from tallyhouse.plans.quality.consistency import publish_consistent
from tallyhouse.sources.store import TableStore
from tests.support import make_arrow_table, to_multiset, rows

DAY = date(2011, 3, 1)


def make_person(person_id: int, **overrides: object) -> dict:
    defaults = {"given_name": "A", "full_name": "A B", "email": "a@example.test"}
    return {
        "person_id": person_id,
        "is_student": True,
        "is_staff": True,
        **defaults,
        **overrides,
    }


def make_variation(code: str, **overrides: str | None) -> dict:
    return {
        "subject_code": code,
        "vtype": "exemption",
        "ext_equiv": "elsewhere",
        **overrides,
    }


ROLE = {"unit_code": "U", "role_name": "Dean", "start_date": DAY}
MEETING = {
    "room_no": "R",
    "day_of_week": 1,
    "start_hour": 9,
    "end_hour": 11,
    "start_date": DAY,
    "end_date": DAY,
}
EXTRACTS = {
    "orgunits": [("U", "School", "U", None, ["U", "U", "X", None])],
    "semesters": [(1, 2011, "S1"), (2, 2011, "s1")],
    "people": [
        make_person(
            1, campus_no=7, affiliations=[ROLE, ROLE, ROLE | {"role_name": None}]
        ),
        make_person(2, campus_no=7, supervisor_id=99, affiliations=[ROLE]),
        make_person(3, supervisor_id=2),
        make_person(4, supervisor_id=3),
        make_person(5, supervisor_id=6),
        make_person(6, supervisor_id=5, is_student=False),
        make_person(7, campus_no=8, email="nobody", is_staff=False),
        make_person(10, campus_no=8),
        make_person(11, supervisor_id=7),
    ],
    "programs": [(1, "3978", "Computing", 96, "U", "UG")],
    "subjects": [
        (1, "OLD", "n", -1),
        (2, "OLD", "n", *[None] * 6, 1),
        (3, "NEW", "n" * 65),
        (4, "NEW", "n"),
    ],
    "courses": [
        (1, 4, 1, None, [MEETING, MEETING, None]),
        (2, 2, 1, None, [MEETING]),
        (3, 2, 9),
        (4, 4, 2),
    ],
    "course_staff": [(1, 1, "Tutor"), (1, 1, "Tutor"), (1, 4, "Tutor")],
    "course_enrolments": [
        (1, 1, 1, 50, None, None, datetime(2011, 7, 2)),
        (1, 1, 1, 50, None, None, datetime(2011, 7, 2)),
        (2, 1, 1, 60, None, None, datetime(2011, 7, 1)),
        (3, 1, 1, 101, None, None, datetime(2011, 7, 3)),
        (4, 6, 1, 50, None, None, datetime(2011, 7, 1)),
    ],
    "program_enrolments": [
        (9, 1, 1, 1, 4, [{"stream_code": "A"}], [make_variation("NEW")]),
        (
            10,
            1,
            1,
            1,
            5,
            [{"stream_code": "A"}] * 2,
            [make_variation("NEW"), make_variation("OLD"), make_variation("NONE")],
        ),
        (
            11,
            5,
            1,
            1,
            None,
            None,
            [make_variation("NEW", ext_equiv=None), make_variation("NEW")],
        ),
    ],
}

# One OUTCOME_BY_CODE key per row, grouped by table and row ID.
EXPECTED_OUTCOMES = {
    "orgunits": {"U": "l"},
    "owners": {"U": "ldoi"},
    "semesters": {1: "l", 2: "i"},
    "people": {
        1: "l",
        2: "d",
        3: "p",
        4: "p",
        5: "l",
        6: "l",
        7: "i",
        10: "l",
        11: "o",
    },
    "affiliations": {1: "ldi", 2: "p"},
    "programs": {1: "l"},
    "subjects": {1: "i", 2: "p", 3: "i", 4: "l"},
    "courses": {1: "l", 2: "p", 3: "o", 4: "p"},
    "classes": {1: "lli", 2: "p"},
    "course_staff": {1: "ldp"},
    "course_enrolments": {1: "ld", 2: "d", 3: "i", 4: "o"},
    "program_enrolments": {9: "p", 10: "l", 11: "l"},
    "streams": {9: "p", 10: "ld"},
    "variations": {9: "p", 10: "dpo", 11: "il"},
}
OUTCOME_BY_CODE = {
    "l": "loaded",
    "i": "invalid",
    "d": "duplicate",
    "o": "orphan",
    "p": "dependent",
}


def test_assigns_first_matching_outcome_to_each_row(spark, tmp_path):
    for name, records in EXTRACTS.items():
        pq.write_table(make_arrow_table(name, records), tmp_path / f"{name}.parquet")
    assert to_multiset(
        publish_consistent(spark, str(tmp_path), str(tmp_path / "out"))
    ) == to_multiset(
        (table, str(row_id), OUTCOME_BY_CODE[code], codes.count(code))
        for table, codes_by_id in EXPECTED_OUTCOMES.items()
        for row_id, codes in codes_by_id.items()
        for code in set(codes)
    )
    store = TableStore(spark, str(tmp_path / "out"))
    assert rows(store.read("course_enrolments")) == EXTRACTS["course_enrolments"][:1]
    expected_quarantined = [(1, 1, "Tutor", "duplicate"), (1, 4, "Tutor", "dependent")]
    assert to_multiset(store.read("course_staff_quarantine")) == to_multiset(
        expected_quarantined
    )
