"""Expose the university tables, helper views and reports as a persistent database for SQL clients.

The catalog can only persist views as SQL text, so each function in ``reports`` has a SQL template here with the same
parameters. The views are not materialised: they read the source tables on every query.
"""

from __future__ import annotations

import inspect
from collections.abc import Mapping

from tallyhouse.plans.university import reports
from tallyhouse.plans.university.loads import UNIVERSITY_TABLES
from tallyhouse.plans.university.publishing import STANDARD_REPORTS, Report
from tallyhouse.plans.university.records import MARK_RANGE
from tallyhouse.sources.database import (
    Database,
    SqlFunction,
    validate_identifier,
    sql_literal,
)
from tallyhouse.sources.schemas import TABLE_SCHEMAS

VALID_MARK = f"CASE WHEN mark BETWEEN {MARK_RANGE[0]} AND {MARK_RANGE[1]} THEN mark END"

_FUNCTIONS = (
    SqlFunction(
        "rounded_ratio",
        "part BIGINT, whole BIGINT",
        "DECIMAL(5, 2)",
        "CAST((200 * part + if(part < 0, -1, 1) * abs(whole)) DIV nullif(2 * whole, 0) AS DECIMAL(19, 0)) * 0.01",
    ),
    SqlFunction(
        "standing",
        "attempts BIGINT, passes BIGINT",
        "STRING",
        """CASE WHEN passes = 0 AND attempts > 1 THEN 'Probation'
                WHEN 100 * passes DIV nullif(attempts, 0) > 50 THEN 'Good' ELSE 'Referral' END""",
    ),
)

_HELPER_VIEWS = {
    "persons": "SELECT person_id, campus_no, full_name AS name, email, is_student FROM people",
    "student_types": "SELECT person_id AS student_id, stype FROM people",
    "units": "SELECT unit_code, unit_type, long_name AS unit FROM orgunits",
    "degrees": "SELECT program_id, program_code AS code, program_name AS name, offered_by AS unit_code FROM programs",
    "terms": """
        SELECT semester_id, acad_year AS year, term, semester_name AS semester, start_date AS starts FROM semesters""",
    "subject_versions": """
        SELECT subject_id, subject_code AS code, subject_name AS name, uoc, offered_by AS unit_code FROM subjects""",
    "course_subjects": "SELECT * FROM courses JOIN subject_versions USING (subject_id)",
    "course_terms": "SELECT * FROM courses JOIN terms USING (semester_id)",
    "offerings": "SELECT * FROM course_terms JOIN subject_versions USING (subject_id)",
    "program_terms": "SELECT * FROM program_enrolments JOIN terms USING (semester_id)",
    "marks": f"""
        SELECT student_id, course_id, max_by({VALID_MARK}, struct(recorded_at, entry_id)) AS mark
        FROM course_enrolments GROUP BY student_id, course_id""",
    "affiliations": "SELECT person_id, inline(affiliations) FROM people",
}

_REPORTS = {
    reports.rooms_used: """
        SELECT DISTINCT room_no, room_name
        FROM (SELECT inline(classes) FROM offerings WHERE code = {code} AND year = {year} AND term = {term})
        WHERE room_type = {room_type} AND room_no IS NOT NULL""",
    reports.teachers_of: """
        WITH taken AS (
            SELECT DISTINCT course_id FROM course_enrolments WHERE student_id = (
                SELECT if(count(*) > 1, raise_error('Several students are named ' || {student_name}), max(person_id))
                FROM persons WHERE is_student AND name = {student_name}))
        SELECT campus_no, name FROM persons
        WHERE person_id IN (SELECT DISTINCT staff_id FROM course_staff JOIN taken USING (course_id))""",
    reports.co_enrolled: """
        WITH takers AS (
            SELECT student_id FROM course_enrolments JOIN offerings USING (course_id) WHERE code IN ({codes})
            GROUP BY student_id, semester_id HAVING count(DISTINCT code) = size(array_distinct(array({codes}))))
        SELECT DISTINCT campus_no, full_name AS name FROM people
        WHERE stype = {stype} AND person_id IN (SELECT student_id FROM takers)""",
    reports.cohort_programs: """
        WITH sizes AS (
            SELECT program_id, count(*) AS n, count_if(stype = {stype}) AS n_cohort
            FROM (SELECT DISTINCT program_id, student_id FROM program_enrolments)
            LEFT JOIN student_types USING (student_id) GROUP BY program_id)
        SELECT DISTINCT code, name FROM degrees JOIN sizes USING (program_id)
        WHERE n_cohort > 0 AND 100 * n_cohort DIV n BETWEEN array({bounds})[0] AND array({bounds})[1]""",
    reports.best_minimum: """
        WITH large AS (
            SELECT course_id, min(mark) AS lowest FROM marks WHERE course_id IS NOT NULL
            GROUP BY course_id HAVING count(mark) > {more_than})
        SELECT code, name, semester FROM offerings JOIN large USING (course_id)
        WHERE lowest = (SELECT max(lowest) FROM large)""",
    reports.headcounts: """
        WITH enrolled AS (
            SELECT student_id, bool_or(array_contains(streams.stream_name, {stream})) AS in_stream,
                   bool_or(unit = {unit}) AS in_unit, bool_or(code = {program_code}) AS in_program
            FROM program_terms LEFT JOIN degrees USING (program_id) LEFT JOIN units USING (unit_code)
            WHERE year = {year} AND term = {term} GROUP BY student_id)
        SELECT count_if(in_stream AND stype = 'local') AS num1, count_if(in_unit AND stype = 'intl') AS num2,
               count_if(in_program) AS num3
        FROM enrolled LEFT JOIN student_types USING (student_id)""",
    reports.role_holders: """
        WITH appointments AS (
            SELECT DISTINCT person_id, start_date AS starting, unit AS school
            FROM affiliations JOIN units USING (unit_code)
            WHERE role_name = {role} AND is_primary AND unit_type = {unit_type}),
        taught AS (
            SELECT DISTINCT staff_id AS person_id, course_id FROM course_staff
            WHERE staff_id IN (SELECT person_id FROM appointments)),
        loads AS (
            SELECT person_id, count(DISTINCT subject_id) AS num_subjects
            FROM taught JOIN course_subjects USING (course_id) GROUP BY person_id)
        SELECT name, school, email, starting, num_subjects
        FROM loads JOIN persons USING (person_id) JOIN appointments USING (person_id)""",
    reports.popular_subjects: """
        WITH large AS (
            SELECT course_id FROM course_enrolments
            GROUP BY course_id HAVING count(DISTINCT student_id) >= {min_students}),
        popular AS (
            SELECT subject_id FROM courses JOIN large USING (course_id)
            GROUP BY subject_id HAVING count(*) >= {min_offerings})
        SELECT code || ' ' || name AS subject FROM subject_versions JOIN popular USING (subject_id)""",
    reports.peak_years: """
        WITH members AS (
            SELECT DISTINCT unit_code, year, student_id FROM program_terms JOIN degrees USING (program_id)),
        counts AS (
            SELECT unit_code, year, count(*) AS num, max(count(*)) OVER (PARTITION BY unit_code) AS peak
            FROM members JOIN student_types USING (student_id) WHERE stype = {stype} GROUP BY unit_code, year)
        SELECT year, num, unit FROM counts JOIN units USING (unit_code) WHERE num = peak""",
    reports.top_students: """
        WITH means AS (
            SELECT student_id AS person_id, rounded_ratio(sum(mark), count(mark)) AS avg_mark FROM marks
            WHERE course_id IN (SELECT course_id FROM course_terms WHERE year = {year} AND term = {term})
            GROUP BY student_id HAVING count(mark) >= {min_marks})
        SELECT campus_no, name, avg_mark FROM means JOIN persons USING (person_id)
        WHERE avg_mark >= (SELECT min(avg_mark) FROM (SELECT avg_mark FROM means ORDER BY avg_mark DESC LIMIT {k}))
        ORDER BY avg_mark DESC, campus_no""",
    reports.intake_standing: """
        WITH intake AS (SELECT * FROM persons WHERE startswith(CAST(campus_no AS STRING), {intake})),
        counts AS (
            SELECT student_id AS person_id, count(mark) AS attempts, count_if(mark >= {pass_mark}) AS passes FROM marks
            WHERE course_id IN (SELECT course_id FROM course_terms WHERE year = {year} AND term = {term})
              AND student_id IN (SELECT person_id FROM intake)
            GROUP BY student_id)
        SELECT campus_no, name, standing(attempts, passes) AS academic_standing
        FROM counts JOIN intake USING (person_id) WHERE attempts > 0""",
    reports.pass_rates: """
        WITH family AS (SELECT * FROM offerings WHERE startswith(code, {code_prefix}) AND term IN ({terms})),
        required AS (
            SELECT DISTINCT year, term FROM terms
            WHERE year BETWEEN array({years})[0] AND array({years})[1] AND term IN ({terms})),
        regular AS (
            SELECT code FROM (SELECT DISTINCT code, year, term FROM family) ran
            LEFT JOIN required ON ran.year = required.year AND ran.term = required.term
            GROUP BY code HAVING count(required.term) = (SELECT count(*) FROM required)),
        rates AS (
            SELECT course_id, CAST(rounded_ratio(count_if(mark >= {pass_mark}), count(mark)) AS DECIMAL(4, 2)) AS rate
            FROM marks WHERE course_id IN (SELECT course_id FROM family) GROUP BY course_id)
        SELECT code, name, substr(CAST(year AS STRING), 3) AS year, {rate_per_term}
        FROM family JOIN regular USING (code) JOIN rates USING (course_id) WHERE rate IS NOT NULL
        GROUP BY ALL ORDER BY code, name, year""",
}


def install_reports(
    database: Database,
    data_dir: str,
    report_defs: Mapping[str, Report] = STANDARD_REPORTS,
) -> None:
    """Register the tables in ``data_dir``, the helper views and one view per report, without reading any rows.

    Each report must be a function from ``reports``, with any arguments bound by keyword using ``functools.partial``.
    Unsupported reports raise ``ValueError`` before the database is modified.
    """
    views = _HELPER_VIEWS | {
        name: build_report_sql(report) for name, report in report_defs.items()
    }
    for name in UNIVERSITY_TABLES:
        database.add_table(name, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])
    for function in _FUNCTIONS:
        database.add_function(function)
    for name, query in views.items():
        database.add_view(name, query)


def build_report_sql(report: Report) -> str:
    """Render a report as SQL over the helper views, inlining parameters as literals to allow predicate pushdown."""
    template = _REPORTS.get(getattr(report, "func", report))
    if template is None:
        raise ValueError(f"{report} has no counterpart in SQL")
    _, *parameters = inspect.signature(report).parameters.values()
    values = {parameter.name: parameter.default for parameter in parameters}
    rate_exprs = [
        f"max(rate) FILTER (WHERE term = {sql_literal(term)}) AS {validate_identifier(f'{term.lower()}_ps_rate')}"
        for term in values.get("terms", ())
    ]
    literals = {name: sql_literal(value) for name, value in values.items()}
    return template.format(rate_per_term=", ".join(rate_exprs), **literals)
