"""Generators for small synthetic test tables, including deliberately corrupted text.

Values have low cardinality so that ties, duplicates, nulls, orphaned foreign keys and cycles occur frequently.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table

TEXTS = [
    None,
    "",
    " ",
    "a",
    "B",
    "a, b",
    "None",
    "O'Hara",
    '"True"',
    "'\"",
    "a\\",
    "\\N",
    "x\r\n",
    "\t",
    "é\xa0",
    "😀",
]
VERBS = [
    "import",
    "import",
    "delete",
    "list",
    "get",
    "value",
    "value",
    "rank",
    "rank",
    "IMPORT",
]
TOP_SPECS = [
    None,
    "",
    "2",
    "+1",
    "-2",
    "007",
    "100",
    "101",
    "0",
    "-0",
    " 2",
    "2\n",
    "--1",
    "٣",
]
SORT_SPECS = [
    None,
    "",
    "id",
    "+id,-id",
    "-creation_time,indicator",
    "id,",
    "ID",
    "idid",
    "id\n",
]
DATES = [
    "2015-03-04",
    "03/04/2015",
    "25/4/2015",
    "2015-02-30",
    "2015-3-4",
    " 2015-03-04",
    "1/2/15",
    "1999-12-31",
    None,
]
CODES = ["INFX9310", "INFX9020", "INFX9001", "ABCD1000", "ABCD2000", "WXYZ9000"]
UNITS = ["U1", "U2", "U3", "U4", "U5"]


def write_tables(folder: Path, seed: int) -> str:
    """Write all input tables into a folder and return its path."""
    rng = Random(seed)
    tables = {
        **generate_film_tables(rng),
        "indicator_calls": generate_call_log(rng),
        **generate_university_tables(rng),
    }
    tables["indicator_pages"] = generate_landed_pages(rng)
    tables |= generate_group_tables(rng)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def generate_film_tables(rng: Random) -> dict[str, list[dict]]:
    def random_serialized_list(*fields: str) -> str | None:
        records = [
            {"id": rng.randrange(5), "credited": rng.random() < 0.5}
            | {name: rng.choice(TEXTS) for name in fields if rng.random() < 0.9}
            for _ in range(rng.randrange(4))
        ]
        text = rng.choice([repr, json.dumps])(records)
        return rng.choice([text] * 7 + [None, "", text[:-1]])

    movies = [
        {
            "movie_id": rng.randrange(30),
            "title": rng.choice(TEXTS),
            "popularity": rng.choice([None, 0.1, 2.5, 7.0, 99999.9]),
            "budget": rng.choice([None, 0.0, -0.0, 3.0, 50.0, 50.0, 1e9]),
            "revenue": rng.choice([None, 0.0, 100.0, 1e-7]),
            "genres": random_serialized_list("name"),
            "original_language": rng.choice([None, "", "en", "EN", "fr"]),
            "production_companies": random_serialized_list("name"),
            "production_countries": random_serialized_list("name"),
            "release_date": rng.choice(DATES),
            "runtime": rng.choice([None, 90.0, 120.5]),
            "spoken_languages": random_serialized_list("name"),
            "vote_average": rng.choice([None, 5.5, 8.0]),
            "vote_count": rng.choice([None, 0, 12]),
            "overview": rng.choice(TEXTS),
        }
        for _ in range(60)
    ]
    credits = [
        {
            "movie_id": rng.randrange(34),
            "cast_list": random_serialized_list("character", "name", "photo"),
            "crew_list": random_serialized_list("job"),
        }
        for _ in range(50)
    ]
    return {
        "movies": _with_duplicates(rng, movies),
        "credits": _with_duplicates(rng, credits),
    }


def generate_call_log(rng: Random, n_calls: int = 400) -> list[dict]:
    countries = [None, "", "Aland", "aland", "Île"]

    def random_response() -> str | None:
        records = [
            {
                "indicator": {"id": "X", "value": rng.choice(TEXTS)},
                "country": rng.choice([None, *[{"value": name} for name in countries]]),
                "date": rng.choice(
                    [
                        "2012",
                        "2015",
                        "2016",
                        "2016Q3",
                        "2017",
                        "2011",
                        "2018",
                        "201",
                        "n/a",
                        None,
                    ]
                ),
                "value": rng.choice([None, 0, -0.0, 1, 1.0, 2.5, -3, 1e21]),
            }
            for _ in range(rng.choice([0, 1, 25, 40]))
        ]
        text = json.dumps([{"page": 1}, records], indent=rng.choice([None, 1]))
        return rng.choice(
            [text] * 12
            + [None, "", "<html>", "[]", "[{}]", "[{},null]", text[:-1], text + "]"]
        )

    calls = [
        {
            "call_id": call_id,
            "called_at": datetime(2020, 3, rng.choice([8, 13, 18]), 2)
            + timedelta(seconds=rng.randrange(9) * 900.25),
            "verb": rng.choice(VERBS),
            "indicator_code": rng.choice(
                ["A", "B", "C", "a", "A "] * 3
                + [None, "", " \t", "\u2003", "A?", "D", "E"]
            ),
            "obs_year": rng.choice([None, 2012, 2016, 2016, 2018]),
            "country": rng.choice(countries),
            "top_spec": rng.choice(TOP_SPECS),
            "sort_spec": rng.choice(SORT_SPECS),
            "response": random_response(),
        }
        for call_id in range(n_calls)
    ]
    return _with_duplicates(rng, calls)


def generate_landed_pages(rng: Random, n_fetches: int = 90) -> list[dict]:
    def random_response(page: int, n_pages: int) -> str | None:
        records = [
            {
                "indicator": {"value": rng.choice(TEXTS)},
                "country": {"value": rng.choice(TEXTS)},
                "date": rng.choice(["2012", "2016Q3", "2018"]),
                "value": rng.choice([None, 0, 1, 2.5]),
            }
            for _ in range(rng.choice([0, *[1, 4, 6] * 4]))
        ]
        header = {
            "page": rng.choice([page] * 30 + [str(page), float(page), page + 1, None])
        }
        text = json.dumps(
            [
                header
                | {
                    "pages": rng.choice(
                        [n_pages] * 30 + [n_pages + 1, str(n_pages), True]
                    )
                },
                records,
            ]
        )
        return rng.choice([text] * 20 + [None, "<html>", text[:-1]])

    landed_pages = []
    for fetch_index in range(n_fetches):
        code, n_pages = rng.choice([*"ABCDEFGHIJKLMa", None, " ", "A?"]), rng.randint(
            1, 3
        )
        page_numbers = [
            page
            for page in range(1, n_pages + 1)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2]))
        ]
        landed_pages += [
            (
                fetch_index // 2,
                datetime(2020, 3, rng.randint(2, 5)),
                code,
                random_response(n, n_pages),
            )
            for n in page_numbers
        ]
    return _with_duplicates(
        rng,
        [
            (n, *record)
            for n, record in enumerate(rng.sample(landed_pages, len(landed_pages)))
        ],
    )


def deduplicate_and_sort_calls(calls: list[dict]) -> list[dict]:
    """Deduplicate calls by ``call_id`` and sort them in processing order (``called_at``, then ``call_id``)."""
    return sorted(
        {call["call_id"]: call for call in calls}.values(),
        key=itemgetter("called_at", "call_id"),
    )


def generate_enrolment_feed(
    rng: Random, n_entries: int, n_students: int, n_courses: int
) -> list[dict]:
    entries = [
        {
            "entry_id": entry_id,
            "student_id": rng.randrange(n_students),
            "course_id": rng.randrange(n_courses),
            "mark": rng.choice([None, -1, 0, 49, 50, 50, 75, 100, 100, 101]),
            "grade": rng.choice([None, "PS", "HD", "FL", "A"] * 3 + ["ps", "", 'é"']),
            "stueval": rng.choice([None, 1, 3, 6] * 3 + [0, 7]),
            "recorded_at": datetime(2011, rng.choice([5, 6, 7, 8]), 1),
        }
        for entry_id in range(n_entries)
    ]
    return _with_duplicates(rng, entries)


def generate_university_tables(rng: Random) -> dict[str, list]:
    def random_array(make_element) -> list | None:
        return rng.choice(
            [
                None,
                [],
                [make_element()],
                [make_element(), make_element(), None],
                [make_element()] * 2,
            ]
        )

    def random_unit_code() -> str | None:
        return rng.choice([*UNITS, "U9", None])

    def random_homepage() -> str | None:
        return rng.choice([None, "http://", "https://"])

    def random_date() -> date | None:
        return rng.choice(
            [None] + [date(2011, 12, 1) + timedelta(days=rng.randrange(500))] * 9
        )

    def random_affiliation() -> dict:
        return {
            "unit_code": random_unit_code(),
            "role_name": rng.choice(["Dean", "Dean", "dean", None]),
            "is_primary": rng.choice([True, True, False, None]),
            "start_date": rng.choice([None, date(2001, 1, 1)]),
            "end_date": rng.choice([None, date(2009, 1, 1)]),
        }

    def random_meeting() -> dict:
        return {
            "room_no": rng.choice(["R1", "R1", "R2", None]),
            "room_name": rng.choice(["Hall", None]),
            "room_type": rng.choice(["Laboratory", "Laboratory", "laboratory", None]),
            "capacity": rng.choice([None, -1, 20]),
            "day_of_week": rng.choice([0, 0, 0, 1, 6, 6, 7, None]),
            "start_hour": rng.choice([7, 8, 8, 9, 22, None]),
            "end_hour": rng.choice([9, 11, 11, 23, 24]),
            "start_date": random_date(),
            "end_date": rng.choice(
                [random_date(), date(2012, 12, 31), date(2014, 1, 5)]
            ),
            "repeats": rng.choice([None, 0, 1, 2, 3, 60, 2**31 - 1]),
        }

    def random_variation() -> dict:
        fields = ("subject_code", "vtype", "int_equiv", "ext_equiv")
        return {name: rng.choice([None, "", "exemption"]) for name in fields}

    terms = [(2010, "S1"), (2011, "S1"), (2011, "S1"), (2012, "S2"), (2013, "S1")]
    terms += [(None, "S1"), (1911, "S2"), (2011, "X1")]
    prereq_codes = [*CODES, "NONE0000", "xABCD1000", "abcd1000"]
    people = [
        {
            "person_id": person_id,
            "campus_no": rng.choice([None, 313, 3130, 3131, 4313]),
            "given_name": rng.choice(TEXTS),
            "family_name": rng.choice(["😀" * 128, "x" * 129, None]),
            "full_name": "Oriel Quenthavy" if person_id < 2 else rng.choice(TEXTS),
            "email": rng.choice([None, "a@example.test", "nobody"]),
            "gender": rng.choice([None, "m", "f", "F"]),
            "birthday": random_date(),
            "is_student": person_id == 0 or (person_id > 1 and rng.random() < 0.8),
            "stype": rng.choice([None, "local", "intl", "intl", "intl "]),
            "is_staff": rng.random() < 0.7,
            "supervisor_id": rng.choice([None] + [rng.randrange(34)] * 6),
            "affiliations": random_array(random_affiliation),
        }
        for person_id in range(32)
    ]
    subjects = [
        {
            "subject_id": subject_id,
            "subject_code": CODES[subject_id % len(CODES)],
            "subject_name": rng.choice(["Logic", "Logic ", "n" * 65]),
            "uoc": rng.choice([None, -6, 0, 3, 6, 6, 6]),
            "offered_by": random_unit_code(),
            "career": rng.choice([None, "UG", "ug"]),
            "syllabus": rng.choice(TEXTS),
            "prereq_text": rng.choice([None, " or ".join(rng.sample(prereq_codes, 2))]),
            "equivalent_group": rng.choice([None] * 6 + [1, 2]),
            "replaces_id": rng.choice([None, rng.randrange(16), rng.randrange(16)]),
        }
        for subject_id in range(14)
    ]
    return {
        "people": people,
        "subjects": subjects,
        "semesters": [
            (
                semester_id,
                year,
                term,
                f"Term {semester_id % 6}",
                date(year or 2011, 3, 1),
                date(year or 2011, 6, 1),
            )
            for semester_id, (year, term) in enumerate(terms)
        ],
        "orgunits": [
            (
                code,
                unit_type,
                code,
                rng.choice([None, "Faculty of Engineering"]),
                random_array(random_unit_code),
            )
            for code, unit_type in zip(
                UNITS, ["Faculty", "Faculty", "School", "Faculty", "School"]
            )
        ],
        "programs": [
            (
                program_id,
                rng.choice(["3978", "0042"]),
                "Arts",
                rng.choice([None, -1, 96]),
                random_unit_code(),
                "RS",
            )
            for program_id in range(8)
        ],
        "courses": [
            (
                course_id,
                rng.choice([0, 0, 1, rng.randrange(15)]),
                rng.randrange(9),
                random_homepage(),
                random_array(random_meeting),
            )
            for course_id in range(90)
        ],
        "course_staff": _with_duplicates(
            rng,
            [
                (
                    rng.randrange(92),
                    rng.randrange(34),
                    rng.choice(["Convenor", "Tutor"]),
                )
                for _ in range(150)
            ],
        ),
        "course_enrolments": generate_enrolment_feed(
            rng, 4500, n_students=36, n_courses=92
        ),
        "program_enrolments": [
            (
                enrolment_id,
                rng.randrange(38),
                rng.randrange(9),
                rng.randrange(1, 10),
                rng.choice([None, 1, 99]),
                random_array(lambda: {"stream_name": rng.choice([None, "Chemistry"])}),
                random_array(random_variation),
                rng.choice(TEXTS),
            )
            for enrolment_id in range(300)
        ],
    }


def generate_group_tables(rng: Random) -> dict[str, list]:
    groups = [
        {
            "group_id": group_id,
            "group_name": rng.choice(
                [None, "Core", "core", f"Set {group_id}", "😀" * 128, "x" * 129]
            ),
            "kind": rng.choice(
                ["subject", "stream", "program", "student", "student", "Subject"]
            ),
            "logic": rng.choice([None, "and", "or", "AND"]),
            "defined_by": rng.choice(["enumerated", "pattern", "query", "list"]),
            "parent_id": rng.choice([None, 0, rng.randrange(70)]),
            "definition": rng.choice([None, "", "é" * 16384, "%" * 16385]),
        }
        for group_id in range(60)
    ]
    members = [
        (
            rng.randrange(64),
            *(
                rng.choice([None, None, *values])
                for values in ([1, 99], [2, 99], ["", "A"])
            ),
        )
        for _ in range(200)
    ]
    return {"academic_groups": groups, "group_members": _with_duplicates(rng, members)}


def _with_duplicates(rng: Random, records: list) -> list:
    return records + rng.sample(records, len(records) // 8)
