"""Test nested group expansion against a Python set-based reference, and the stored query sandbox restrictions."""

from __future__ import annotations

import re
from random import Random

import pytest

from tallyhouse.plans.university.groups import expand_groups
from tallyhouse.plans.university.stored_queries import Sandbox
from tallyhouse.session import QUERY_ERRORS
from tests.support import to_multiset, make_df, rows
from tests.test_university import records

SUBJECT_CODES = {
    1: "COMP1000",
    2: "COMP9000",
    3: "COMP9001",
    4: "MATH9000",
    5: "MATH1.\\0",
}
CODE_PATTERNS = [
    "COMP9___",
    " ____9%, ,MATH1000",
    "%0",
    "comp%",
    "C%1,M%",
    "COMP9*",
    "MATH1.\\_",
    "",
    None,
]
EXPECTED_IDS_BY_QUERY = {
    "SELECT subject_id FROM subjects WHERE uoc > 3 AND subject_name <> '{x}; drop';": {
        2,
        4,
    },
    "WITH s AS (SELECT subject_id + 3 FROM subjects) SELECT * FROM s UNION ALL SELECT NULL": {
        4,
        5,
    },
    "SELECT subject_id FROM subjects WHERE uoc < 0": set(),
    "SELECT subject_id DIV (uoc - 6) FROM subjects": None,
    "SELECT subject_code FROM subjects": None,
    "DROP TABLE subjects": None,
    None: None,
}


def make_group_catalog(groups: list[tuple], members: list[tuple]):
    return records(
        subjects=[
            (subject_id, code, "Subject", 3 if subject_id % 2 else 6)
            for subject_id, code in SUBJECT_CODES.items()
        ],
        programs=[(1, "3978", "Computing")],
        people=[
            {"person_id": i, "campus_no": 3130 + i, "is_student": i < 2}
            for i in range(3)
        ],
        program_enrolments=[
            {
                "streams": [
                    {"stream_code": code, "stream_name": code.lower()} for code in "AB"
                ]
            }
        ],
        academic_groups=groups,
        group_members=members,
    )


def test_nested_groups_match_set_based_reference():
    rng, groups = Random(3), []
    valid_queries = [
        sql for sql, members in EXPECTED_IDS_BY_QUERY.items() if members is not None
    ]
    for group_id in range(150):
        defined_by = rng.choice(["enumerated", "pattern", "query"])
        definition = rng.choice(
            CODE_PATTERNS
            if defined_by == "pattern"
            else [*EXPECTED_IDS_BY_QUERY, *valid_queries * 6]
        )
        logic, negated = rng.choice([None, "and", "and", "or", "AND"]), rng.choice(
            [None, False, True]
        )
        groups.append(
            (
                group_id,
                None,
                "subject",
                logic,
                defined_by,
                negated,
                group_id // 3 - 4,
                definition,
            )
        )
    memberships = [(rng.randrange(155), rng.randint(1, 6)) for _ in range(150)]

    def resolve_members(group_id: int) -> set[int] | None:
        _, _, _, logic, defined_by, negated, _, definition = groups[group_id]
        if defined_by == "query" or (defined_by == "pattern" and definition is None):
            direct_members = EXPECTED_IDS_BY_QUERY[definition]
        elif defined_by == "pattern":
            patterns = [
                re.escape(item.strip()).replace("_", ".").replace("%", ".*")
                for item in definition.split(",")
            ]
            direct_members = {
                member
                for member, code in SUBJECT_CODES.items()
                if re.fullmatch("|".join(patterns), code)
            }
        else:
            direct_members = {
                member for group, member in memberships if group == group_id
            } & SUBJECT_CODES.keys()
        child_sets = [
            resolve_members(child[0]) for child in groups if child[6] == group_id
        ]
        if None in (direct_members, *child_sets):
            return None
        combined = direct_members | (set.intersection if logic == "and" else set.union)(
            *child_sets or [set()]
        )
        return SUBJECT_CODES.keys() - combined if negated else combined

    expected = {group_id: resolve_members(group_id) for group_id in range(len(groups))}
    assert to_multiset(
        expand_groups(make_group_catalog(groups, memberships), chunk_size=2).listing()
    ) == to_multiset(
        (
            group_id,
            "subject",
            member,
            SUBJECT_CODES.get(member),
            "broken" if members is None else "resolved",
        )
        for group_id, members in expected.items()
        for member in members or [None]
    )


def test_resolves_all_group_kinds_and_reports_broken_groups():
    groups = [
        (
            1,
            None,
            "stream",
            None,
            "query",
            False,
            None,
            "SELECT stream_code FROM streams WHERE stream_name = 'a'",
        ),
        (2, None, "stream", None, "enumerated", True, None, None),
        (3, None, "student", None, "query", False, 1, "SELECT person_id FROM people"),
        (4, None, "program", None, "enumerated", False, 5, None),
        (5, None, "program", None, "enumerated", False, 6, None),
        (6, None, "program", None, "enumerated", False, 5, None),
        (7, None, "Subject", None, "enumerated", True, 1, None),
        (8, None, "subject", "and", "enumerated", True, None, None),
        (9, None, "subject", None, "pattern", False, 8, None),
        (10, None, "student", None, "pattern", False, None, "%"),
        (11, None, "program", None, "enumerated", False, 4, None),
    ]
    members_df, status_df = expand_groups(
        make_group_catalog(
            groups, [(2, None, None, "A"), (2, 1, None, None), (11, None, 1, None)]
        )
    )
    streams = [(1, "stream", None, "A"), (2, "stream", None, "B")]
    students = [(3, "student", 0, None), (3, "student", 1, None)]
    assert to_multiset(members_df) == to_multiset(
        [*streams, *students, (4, "program", 1, "3978"), (11, "program", 1, "3978")]
    )
    expected_problems = {
        5: "circular",
        6: "circular",
        7: "unknown kind",
        8: "broken subgroup",
        9: "no pattern",
    }
    assert (
        dict(rows(status_df.select("group_id", "problem").dropna()))
        == expected_problems
    )


@pytest.fixture(scope="module")
def sandbox(spark):
    return Sandbox(spark, {"allowed": make_df("n int", [(1,)])})


@pytest.mark.parametrize(
    "literal", ["${system:java.version}", "java_method(", "{allowed}; -- reflect("]
)
def test_sandbox_preserves_string_literals(sandbox, literal):
    assert rows(sandbox.query(f"SELECT '{literal}' FROM allowed; ")) == [(literal,)]


@pytest.mark.parametrize(
    "template",
    [
        "SELECT java_${x}method(%s)",
        "SELECT * FROM VALUES (java_method(%s))",
        "SELECT max(n) OVER w FROM allowed WINDOW w AS (ORDER BY reflect(%s))",
        "SELECT n FROM allowed LIMIT length(nvl(try_reflect(%s), 'a'))",
        'EXECUTE IMMEDIATE "SELECT java_method(%s)"',
    ],
)
def test_sandbox_blocks_java_method_calls(spark, sandbox, template):
    with pytest.raises((*QUERY_ERRORS, ValueError)):
        sandbox.query(
            template % "'java.lang.System', 'setProperty', 'stored.query.ran', 'yes'"
        ).collect()
    property_df = spark.sql(
        "SELECT java_method('java.lang.System', 'getProperty', 'stored.query.ran', 'no')"
    )
    assert rows(property_df) == [("no",)]


@pytest.mark.parametrize(
    "text",
    [
        "SELECT n FROM secrets",
        "SELECT n FROM allowed WHERE n IN (WITH secrets AS (SELECT * FROM secrets) SELECT n FROM secrets)",
        "SELECT n FROM parquet.`{folder}`",
        "SELECT java_method('java.lang.System', 'getenv', 'HOME')",
        "SELECT `Try_Reflect` /* */ ('java.lang.System', 'getenv', 'HOME') FROM VALUES (1)",
        "SELECT IDENTIFIER('java' || '_method')('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRANSFORM(n) USING 'cat' AS (line) FROM allowed",
        "SELECT n FROM allowed) UNION (SELECT 2",
        "SELECT 1; SELECT 2",
        "SELECT n, n FROM allowed",
        "DROP VIEW secrets",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_queries(spark, sandbox, tmp_path, text):
    make_df("n int", [(7,)]).createOrReplaceTempView("secrets")
    spark.table("secrets").write.parquet(str(tmp_path / "secrets"))
    with pytest.raises((*QUERY_ERRORS, ValueError)):
        sandbox.query(text.format(folder=tmp_path / "secrets"))
    assert spark.catalog.tableExists("secrets")
