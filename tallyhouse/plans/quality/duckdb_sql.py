"""DuckDB reference queries for the audits. Each constant is named after the query that it is compared with."""

from collections.abc import Iterable

from tallyhouse.plans.university.duckdb_sql import report_views


def with_verdict(counts_sql: str, alias: str) -> str:
    """Add a verdict column to a query that has ``n_excess`` and ``n_missing``."""
    return f"""SELECT *, CASE
        WHEN n_excess > 0 AND n_missing > 0 THEN 'incorrect result tuples'
        WHEN n_excess > 0 THEN 'too many result tuples'
        WHEN n_missing > 0 THEN 'missing result tuples' ELSE 'correct' END AS {alias} FROM ({counts_sql})"""


def differences(actual: str, expected: str) -> str:
    """Build the ``n_excess`` and ``n_missing`` SQL expressions that compare two queries."""
    return f"""(SELECT count(*) FROM (({actual}) EXCEPT ({expected}))) AS n_excess,
               (SELECT count(*) FROM (({expected}) EXCEPT ({actual}))) AS n_missing"""


def _union_with_list_ctes(queries: Iterable[str]) -> str:
    return f"""
    WITH affiliations AS (SELECT person_id, unnest(people.affiliations, max_depth := 2) FROM people),
    classes AS (SELECT unnest(courses.classes, max_depth := 2) FROM courses),
    variations AS (
        SELECT enrolment_id, student_id, program_id, generate_subscripts(e.variations, 1) AS place,
               unnest(e.variations, max_depth := 2)
        FROM program_enrolments e),
    streams AS (SELECT enrolment_id, unnest(e.streams, max_depth := 2) FROM program_enrolments e),
    owners AS (SELECT unit_code, unnest(orgunits.owners) AS owner FROM orgunits)
    {" UNION ALL ".join(queries)}"""


def _table(path: str) -> str:
    return path.partition(".")[0]


MISSING_VALUES = _union_with_list_ctes(
    f"SELECT '{path}' AS column_path, count(*) AS n_rows, count(*) - count({path}) AS n_missing FROM {_table(path)}"
    for path in """
        people.given_name people.full_name people.email affiliations.start_date classes.room_no classes.day_of_week
        classes.start_hour classes.end_hour classes.start_date classes.end_date variations.vtype
        course_enrolments.student_id course_enrolments.course_id""".split()
)

RULE_BREACHES = _union_with_list_ctes(
    f"""SELECT '{path}' AS column_path, count({path}) AS n_checked,
               count(*) FILTER (NOT ({path} {rule})) AS n_violations
        FROM {_table(path)}"""
    for path, rule in {
        "course_enrolments.mark": "BETWEEN 0 AND 100",
        "course_enrolments.stueval": "BETWEEN 1 AND 6",
        "course_enrolments.grade": """IN string_split(
            'AF AS CR DF DN EC FL FN GP HD LE NA NC NF PC PE PS PT RC RD RS SS SY UF WA WC WD WJ XE A B C D E', ' ')""",
        "people.email": "LIKE '%@%'",
        "people.gender": "IN ('m', 'f')",
        "people.stype": "IN ('local', 'intl')",
        "subjects.career": "IN ('UG', 'PG', 'HY', 'RS', 'NA')",
        "programs.career": "IN ('UG', 'PG', 'HY', 'RS', 'NA')",
        "subjects.uoc": ">= 0",
        "programs.uoc": ">= 0",
        "classes.capacity": ">= 0",
        "semesters.acad_year": "> 1945",
        "courses.homepage": "LIKE 'http://%'",
        "classes.day_of_week": "BETWEEN 0 AND 6",
        "classes.start_hour": "BETWEEN 8 AND 22",
        "classes.end_hour": "BETWEEN 9 AND 23",
        "variations.vtype": "IN ('advstanding', 'substitution', 'exemption')",
    }.items()
)

OVERLONG_TEXTS = " UNION ALL ".join(
    f"""SELECT '{path}' AS column_path, #1 AS row_id, length({path})::INT AS n_chars, {limit} AS max_chars
        FROM {_table(path)} WHERE n_chars > {limit}"""
    for limit, paths in {
        64: "people.email subjects.subject_name",
        128: "people.given_name people.family_name people.full_name programs.program_name courses.homepage",
        16384: "subjects.syllabus program_enrolments.notes",
    }.items()
    for path in paths.split()
)

AMBIGUOUS_VARIATIONS = _union_with_list_ctes(
    ["""SELECT enrolment_id, (place - 1)::INT AS pos, student_id, subject_code,
                  if(ext_equiv IS NULL, 'neither', 'both') AS problem
           FROM variations WHERE (int_equiv IS NULL) = (ext_equiv IS NULL)"""]
)

INCONSISTENT_CREDIT = _union_with_list_ctes(
    ["""SELECT ext_equiv, subject_code, count(DISTINCT student_id) AS n_students,
                  count(*) OVER (PARTITION BY ext_equiv) AS n_codes
           FROM variations WHERE subject_code IS NOT NULL AND ext_equiv IN (
               SELECT ext_equiv FROM (
                   SELECT ext_equiv, list_sort(list(DISTINCT subject_code)) AS codes
                   FROM variations WHERE subject_code IS NOT NULL GROUP BY ext_equiv, student_id)
               GROUP BY 1 HAVING count(DISTINCT codes) > 1)
           GROUP BY 1, 2"""]
)

KEY_SUMMARY = _union_with_list_ctes(
    f"""SELECT '{name}' AS key_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
               coalesce(sum(n) FILTER (incomplete), 0)::BIGINT AS n_null,
               count(*) FILTER (n > 1 AND NOT incomplete) AS n_repeated,
               coalesce(sum(n - 1) FILTER (NOT incomplete), 0)::BIGINT AS n_surplus,
               n_repeated = 0 AND (n_null = 0 OR '{name}' = 'campus_no') AS passed
        FROM (SELECT count(*) AS n, {" OR ".join(f"{column} IS NULL" for column in columns.split(", "))} AS incomplete
              FROM {table} GROUP BY {columns})"""
    for name, table, columns in (
        ("course_enrolments", "course_enrolments", "student_id, course_id"),
        ("course_staff", "course_staff", "course_id, staff_id, role_name"),
        ("people", "people", "person_id"),
        ("affiliations", "affiliations", "person_id, unit_code, role_name, start_date"),
        ("campus_no", "people", "campus_no"),
    )
)

FOREIGN_KEY_SUMMARY = _union_with_list_ctes(
    f"""SELECT '{path}' AS column_path, count(value) AS n_checked, count(value) FILTER (orphan) AS n_orphans,
               count(DISTINCT value) FILTER (orphan) AS n_missing_keys
        FROM (SELECT {path} AS value, {path} NOT IN (SELECT {target} FROM {_table(target)}) AS orphan
              FROM {_table(path)})"""
    for target, paths in {
        "people.person_id": """course_enrolments.student_id program_enrolments.student_id
            program_enrolments.advisor_id course_staff.staff_id people.supervisor_id""",
        "courses.course_id": "course_enrolments.course_id course_staff.course_id",
        "subjects.subject_id": "courses.subject_id subjects.replaces_id",
        "semesters.semester_id": "courses.semester_id program_enrolments.semester_id",
        "programs.program_id": "program_enrolments.program_id",
        "orgunits.unit_code": "programs.offered_by subjects.offered_by affiliations.unit_code",
    }.items()
    for path in paths.split()
)

_RESULT_HISTORY = "SELECT student_id, course_id, mark, grade FROM course_enrolments"
_FIRST_RESULTS = f"{_RESULT_HISTORY} QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY recorded_at, entry_id) = 1"
_LATEST_RESULTS = _FIRST_RESULTS.replace(
    "recorded_at, entry_id", "recorded_at DESC, entry_id DESC"
)

VERSION_COMPARISONS = " UNION ALL ".join(
    with_verdict(
        f"SELECT '{name}' AS check_name, {differences(actual, expected)}", "verdict"
    )
    for name, actual, expected in (
        ("same", _RESULT_HISTORY, _RESULT_HISTORY),
        ("superset", _RESULT_HISTORY, _LATEST_RESULTS),
        ("subset", _LATEST_RESULTS, _RESULT_HISTORY),
        ("changed", _LATEST_RESULTS, _FIRST_RESULTS),
    )
)

SPOT_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, {actual} AS actual, {expected}::INT AS expected,
               if(actual IS NOT DISTINCT FROM expected, 'correct', 'incorrect result') AS result
        FROM course_enrolments"""
    for name, actual, expected in (
        ("top_mark", "max(mark)", "100"),
        ("lowest_pass", "min(mark) FILTER (mark >= 50)", "50"),
        (
            "open_rating",
            "min(stueval) FILTER (grade IS NULL AND stueval BETWEEN 1 AND 6)",
            "NULL",
        ),
        (
            "open_rating_one",
            "min(stueval) FILTER (grade IS NULL AND stueval BETWEEN 1 AND 6)",
            "1",
        ),
        ("top_rating", "max(stueval)", "NULL"),
    )
)

AMENDMENT_VERDICTS = with_verdict(
    f"""SELECT course_id, count(new.mark) FILTER (old.mark IS DISTINCT FROM new.mark) AS n_excess,
               count(old.mark) FILTER (old.mark IS DISTINCT FROM new.mark) AS n_missing
        FROM ({_FIRST_RESULTS}) old JOIN ({_LATEST_RESULTS}) new USING (student_id, course_id) GROUP BY course_id""",
    "verdict",
)

_STUDENTS_IN_COURSES = """
    SELECT student_id FROM course_enrolments JOIN courses c USING (course_id) WHERE c.semester_id = s.semester_id"""
_STUDENTS_IN_PROGRAMS = (
    "SELECT student_id FROM program_enrolments p WHERE p.semester_id = s.semester_id"
)

SEMESTER_CHECKS = with_verdict(
    f"SELECT semester_id, semester_name AS test, {differences(_STUDENTS_IN_COURSES, _STUDENTS_IN_PROGRAMS)} FROM semesters s",
    "result",
)

_STUDENTS = "SELECT person_id FROM people WHERE is_student"
_STAFF = "SELECT person_id FROM people WHERE is_staff"

FURTHER_RULES = _union_with_list_ctes(
    [
        f"""SELECT '{rule or f"{table}.{column}"}' AS rule, count({column}) AS n_checked,
                   count({column}) FILTER ({column} NOT IN ({allowed})) AS n_violations FROM {table}"""
        for rule, table, column, allowed in [
            (None, "semesters", "term", "'S1', 'S2', 'X1', 'X2'"),
            ("orgunits.owners", "owners", "owner", "SELECT unit_code FROM orgunits"),
            (None, "variations", "subject_code", "SELECT subject_code FROM subjects"),
            (None, "variations", "int_equiv", "SELECT subject_code FROM subjects"),
            (None, "course_enrolments", "student_id", _STUDENTS),
            (None, "program_enrolments", "student_id", _STUDENTS),
            (None, "course_staff", "staff_id", _STAFF),
            (None, "program_enrolments", "advisor_id", _STAFF),
            (None, "people", "supervisor_id", _STAFF),
        ]
    ]
    + [
        f"""SELECT '{table}.key', count(*), count(*) - (
                SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL) FROM {table}"""
        for table, key in {
            "owners": "unit_code, owner",
            "streams": "enrolment_id, stream_code",
            "variations": "student_id, program_id, subject_code",
        }.items()
    ]
)

SEMESTER_FUNCTION_CHECKS = """
    WITH entries AS (FROM course_enrolments JOIN courses USING (course_id)),
    cases AS (
        SELECT semester_id, unnest(['semester_students', 'semester_top_mark', 'semester_fees']) AS function_name,
               unnest([(SELECT count(DISTINCT student_id) FROM entries WHERE semester_id = s.semester_id),
                       (SELECT max(mark) FROM entries WHERE semester_id = s.semester_id AND mark BETWEEN 0 AND 100),
                       NULL]) AS actual,
               unnest([(SELECT count(DISTINCT student_id) FROM program_enrolments WHERE semester_id = s.semester_id),
                       100 + 0 * acad_year, 100 + 0 * acad_year]) AS wanted
        FROM semesters s)
    SELECT semester_id, function_name, actual, wanted::VARCHAR AS expected,
           CASE WHEN function_name = 'semester_fees' THEN 'No semester_fees function; did it load correctly?'
                WHEN actual IS NOT DISTINCT FROM wanted THEN 'correct' ELSE 'incorrect result' END AS result
    FROM cases"""

AMENDED_RESULTS = f"""
    SELECT *, 'excess' AS difference FROM (({_LATEST_RESULTS}) EXCEPT ({_FIRST_RESULTS}))
    UNION ALL SELECT *, 'missing' FROM (({_FIRST_RESULTS}) EXCEPT ({_LATEST_RESULTS}))"""

AMENDED_VALUES = " UNION ALL ".join(
    f"""SELECT student_id, course_id, 'changed' AS difference, '{column}' AS column_name,
               l.{column}::VARCHAR AS actual, f.{column}::VARCHAR AS expected
        FROM ({_LATEST_RESULTS}) l JOIN ({_FIRST_RESULTS}) f USING (student_id, course_id)
        WHERE l.{column} IS DISTINCT FROM f.{column}"""
    for column in ("mark", "grade")
)

AUDITED_LOAD = f"""
    SELECT 'domain' AS audit, * FROM ({RULE_BREACHES}) UNION ALL SELECT 'not_null', * FROM ({MISSING_VALUES})"""

_GROUP_VIOLATION_PREDICATES = {
    "bad_kind": "kind NOT IN ('subject', 'stream', 'program', 'student')",
    "bad_logic": "logic NOT IN ('and', 'or')",
    "bad_defined_by": "defined_by NOT IN ('enumerated', 'pattern', 'query')",
    "long_name": "length(group_name) > 128",
    "long_definition": "length(definition) > 16384",
    "no_definition": "definition IS NULL AND (defined_by IN ('pattern', 'query') OR kind = 'student')",
    "bad_student_name": """kind = 'student' AND (group_name IS NULL OR EXISTS (
        FROM academic_groups o
        WHERE o.kind = 'student' AND o.group_name = g.group_name AND o.group_id <> g.group_id))""",
    "unknown_parent": "parent_id NOT IN (SELECT group_id FROM academic_groups)",
    "parent_kind": "EXISTS (FROM academic_groups p WHERE p.group_id = g.parent_id AND p.kind <> g.kind)",
}
_MEMBER_ROW_COUNTS = "SELECT *, count(*) AS n_rows FROM group_members GROUP BY ALL"
_MEMBER_VIOLATION_PREDICATES = {
    "unknown_group": "group_id NOT IN (SELECT group_id FROM academic_groups)",
    "unknown_subject": "subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM subjects)",
    "unknown_program": "program_id IS NOT NULL AND program_id NOT IN (SELECT program_id FROM programs)",
    "unknown_stream": """stream_code IS NOT NULL AND NOT EXISTS (
        FROM (SELECT unnest(streams) AS major FROM program_enrolments) WHERE major.stream_code = m.stream_code)""",
    "repeated_member": "n_rows > 1",
    "member_kind": """EXISTS (FROM academic_groups g WHERE g.group_id = m.group_id AND NOT CASE kind
        WHEN 'subject' THEN subject_id IS NOT NULL AND program_id IS NULL AND stream_code IS NULL
        WHEN 'program' THEN subject_id IS NULL AND program_id IS NOT NULL AND stream_code IS NULL
        WHEN 'stream' THEN subject_id IS NULL AND program_id IS NULL AND stream_code IS NOT NULL ELSE false END)""",
}

GROUP_BREACHES = " UNION ALL ".join(
    [
        f"SELECT '{rule}' AS rule, * FROM ({_MEMBER_ROW_COUNTS}) m WHERE {predicate}"
        for rule, predicate in _MEMBER_VIOLATION_PREDICATES.items()
    ]
    + [
        f"SELECT '{rule}', group_id, NULL, NULL, NULL, 1 FROM academic_groups g WHERE {predicate}"
        for rule, predicate in _GROUP_VIOLATION_PREDICATES.items()
    ]
)

INSTALLED_REPORT_CHECKS = " UNION ALL ".join(
    f"""SELECT '{name}' AS test, count(DISTINCT line) AS n_distinct, 0::BIGINT AS n_excess, 0::BIGINT AS n_missing,
               'correct' AS result
        FROM ({sql}) line"""
    for name, (sql, _) in report_views().items()
)
