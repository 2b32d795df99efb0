"""Data quality checks as persistent SQL views and functions, for a database populated by ``install_reports``."""

from __future__ import annotations

from collections.abc import Collection

from tallyhouse.operators.reconcile import DIFF_VERDICT, NO_EXPECTED, NO_SUBJECT
from tallyhouse.plans.quality.cross_checks import SEMESTER_CHECKS, SEMESTER_FUNCTIONS
from tallyhouse.plans.university.publishing import STANDARD_REPORTS
from tallyhouse.plans.university.sql_views import VALID_MARK
from tallyhouse.sources.database import Database, sql_literal
from tallyhouse.sources.store import Snapshot

_SEMESTER_VIEWS = {
    "semester_entries": f"""
        SELECT course_id, student_id, {VALID_MARK} AS mark, semester_id
        FROM course_enrolments JOIN courses USING (course_id)""",
    "semester_differences": """
        WITH sightings AS (
            SELECT semester_id, student_id, true AS in_course FROM semester_entries
            UNION ALL SELECT semester_id, student_id, false FROM program_enrolments),
        students AS (
            SELECT semester_id, bool_and(in_course) AS is_excess, NOT bool_or(in_course) AS is_missing
            FROM sightings GROUP BY semester_id, student_id),
        counts AS (
            SELECT semester_id, count_if(is_excess) AS n_excess, count_if(is_missing) AS n_missing
            FROM students GROUP BY semester_id)
        SELECT semester_id, semester_name, nvl(n_excess, 0) AS n_excess, nvl(n_missing, 0) AS n_missing
        FROM semesters LEFT JOIN counts USING (semester_id)""",
}

# Union and aggregate both sides in a single pass; two set differences would evaluate the view twice.
_COMPARISON_SQL_TEMPLATE = """
    WITH sides AS (SELECT true AS _from_view, * FROM {name} UNION ALL SELECT false, * FROM {name}_expected),
    found AS (
        SELECT bool_or(_from_view) AS _in_view, bool_and(_from_view) AS _only_in_view, * EXCEPT (_from_view)
        FROM sides GROUP BY ALL),
    counts AS (
        SELECT count_if(_in_view) AS n_distinct, count_if(_only_in_view) AS n_excess,
               count_if(NOT _in_view) AS n_missing
        FROM found)
    SELECT '{name}' AS test, *, diff_verdict(n_excess, n_missing) AS result FROM counts"""
_ERROR_SQL_TEMPLATE = """
    SELECT '{name}' AS test, BIGINT(NULL) AS n_distinct, BIGINT(NULL) AS n_excess, BIGINT(NULL) AS n_missing,
           {reason} AS result"""


def install_checks(
    database: Database,
    snapshot: Snapshot | None = None,
    views: Collection[str] = tuple(STANDARD_REPORTS),
) -> None:
    """Create ``diff_verdict``, the semester functions, a ``check_<view>`` view for each view, and ``check_all``.

    Each check compares a live view with the ``<view>_expected`` table as sets of rows, and returns the view's
    ``n_distinct`` row count, ``n_excess``, ``n_missing`` and a ``result``. Reports in ``snapshot`` are registered as
    the expected tables, so the checks show which published reports are stale. If a view or expected table is missing
    at install time, its check reports that instead.
    """
    for name, query in _SEMESTER_VIEWS.items():
        database.add_view(name, query)
    for function in (DIFF_VERDICT, SEMESTER_CHECKS, *SEMESTER_FUNCTIONS):
        database.add_function(function)
    for name in views:
        if snapshot is not None and name in snapshot:
            (path,) = snapshot.paths(name)
            database.add_table(f"{name}_expected", path, snapshot.read(name).schema)
        database.add_view(f"check_{name}", _build_check_sql(database, name))
    database.add_view(
        "check_all", " UNION ALL ".join(f"SELECT * FROM check_{name}" for name in views)
    )


def _build_check_sql(database: Database, name: str) -> str:
    if name in database and f"{name}_expected" in database:
        return _COMPARISON_SQL_TEMPLATE.format(name=name)
    reason = (NO_EXPECTED if name in database else NO_SUBJECT).format(
        name=name, kind="view"
    )
    return _ERROR_SQL_TEMPLATE.format(name=name, reason=sql_literal(reason))
