"""Reconcile the enrolment feed against its own version history and against the program enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import diff_values
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.reconcile import (
    count_differences,
    differing_rows,
    reconcile_functions,
    reconcile_many,
    reconcile_value,
    register_verdict_function,
)
from tallyhouse.plans.university.records import (
    ENROLMENT_KEY,
    MARK_RANGE,
    PASS_MARK,
    RATING_RANGE,
    VERSION_ORDER,
    get_enrolment_entries,
    join_courses,
    null_if_out_of_range,
)
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.database import SqlFunction
from tallyhouse.sources.scratch import materialize

SEMESTER_CHECKS = SqlFunction(
    "semester_checks",
    "",
    "TABLE (semester_id BIGINT, test STRING, n_excess BIGINT, n_missing BIGINT, result STRING)",
    """SELECT semester_id, semester_name, n_excess, n_missing, {db}diff_verdict(n_excess, n_missing)
       FROM {db}semester_differences""",
)
_FROM_SEMESTER_ENTRIES = "FROM {db}semester_entries WHERE semester_id = semester"
SEMESTER_FUNCTIONS = (
    SqlFunction(
        "semester_students",
        "semester BIGINT",
        "BIGINT",
        f"SELECT count(DISTINCT student_id) {_FROM_SEMESTER_ENTRIES}",
    ),
    SqlFunction(
        "semester_top_mark",
        "semester BIGINT",
        "BIGINT",
        f"SELECT max(mark) {_FROM_SEMESTER_ENTRIES}",
    ),
)


def compare_versions(feed: DataFrame) -> DataFrame:
    """Reconcile the feed's full history, its latest results and its first results with each other.

    ``same`` compares the history with its distinct rows, ``superset`` and ``subset`` compare it with the latest
    results in either direction, and ``changed`` compares the latest results with the first.
    """
    versions = materialize(_get_first_and_last_versions(feed, "mark", "grade"))
    history = feed.select(*ENROLMENT_KEY, "mark", "grade")
    tables = {
        "history": history,
        "distinct": history.distinct().toDF("student", "course", "score", "result"),
        "first": versions.select(*ENROLMENT_KEY, "first.*"),
        "last": versions.select(*ENROLMENT_KEY, "last.*"),
    }
    comparisons = {
        "same": ("history", "distinct"),
        "superset": ("history", "last"),
        "subset": ("last", "history"),
        "changed": ("last", "first"),
    }
    return reconcile_many(tables, comparisons)


def diff_amended_results(feed: DataFrame) -> DataFrame:
    """Return the results that amendments added (``excess``) and those they replaced (``missing``)."""
    versions = materialize(_get_first_and_last_versions(feed, "mark", "grade"))
    return differing_rows(
        versions.select(*ENROLMENT_KEY, "last.*"),
        versions.select(*ENROLMENT_KEY, "first.*"),
    )


def diff_amended_values(feed: DataFrame) -> DataFrame:
    """Return each amended mark and grade with its latest (``actual``) and first (``expected``) value."""
    versions = materialize(_get_first_and_last_versions(feed, "mark", "grade"))
    last, first = (
        versions.select(*ENROLMENT_KEY, f"{version}.*") for version in ("last", "first")
    )
    return diff_values(last, first, ENROLMENT_KEY)


def run_spot_checks(feed: DataFrame) -> DataFrame:
    """Compare scalar aggregates of the raw feed with expected values. An expected null means no value should exist."""
    ungraded_ratings = feed.where(
        F.col("grade").isNull() & F.col("stueval").between(*RATING_RANGE)
    )
    checks = {
        "top_mark": (feed.agg(F.max("mark")), MARK_RANGE[1]),
        "lowest_pass": (
            feed.where(F.col("mark") >= PASS_MARK).agg(F.min("mark")),
            PASS_MARK,
        ),
        "open_rating": (ungraded_ratings.agg(F.min("stueval")), None),
        "open_rating_one": (ungraded_ratings.agg(F.min("stueval")), RATING_RANGE[0]),
        "top_rating": (feed.agg(F.max("stueval")), None),
    }
    return union_all(
        _with_check_name(name, reconcile_value(*check))
        for name, check in checks.items()
    )


def classify_amendments(feed: DataFrame) -> DataFrame:
    """Classify the differences between each course's latest and first marks with the SQL function ``diff_verdict``."""
    first_mark = F.col("first.mark")
    last_mark = F.col("last.mark")
    is_amended = ~first_mark.eqNullSafe(last_mark)
    counts = (
        _get_first_and_last_versions(feed, "mark")
        .groupBy("course_id")
        .agg(
            F.count_if(is_amended & last_mark.isNotNull()).alias("n_excess"),
            F.count_if(is_amended & first_mark.isNotNull()).alias("n_missing"),
        )
    )
    register_verdict_function(feed.sparkSession)
    return counts.selectExpr("*", "diff_verdict(n_excess, n_missing) AS verdict")


def register_semester_checks(records: Catalog) -> None:
    """Register the SQL table function ``semester_checks()``.

    It returns one row per semester, comparing the students enrolled in courses with those enrolled in a program.
    """
    course_students = get_enrolment_entries(
        records, records.courses, "semester_id"
    ).select("semester_id", "student_id")
    program_students = records.program_enrolments.select("semester_id", "student_id")
    differences = count_differences(
        course_students, program_students, per=["semester_id"], n_buckets=None
    )
    all_semesters = records.semesters.select("semester_id", "semester_name").join(
        differences, "semester_id", "left"
    )
    all_semesters.fillna(0).createOrReplaceTempView("semester_differences")
    register_verdict_function(all_semesters.sparkSession)
    SEMESTER_CHECKS.register(all_semesters.sparkSession)


def register_semester_functions(records: Catalog) -> None:
    """Register the SQL functions ``semester_students(id)`` and ``semester_top_mark(id)`` over all versions in the feed.

    Spark inlines them and rewrites calls over a whole table as one aggregate and a join.
    """
    entries = records.course_enrolments.select(
        *ENROLMENT_KEY, null_if_out_of_range("mark", MARK_RANGE)
    )
    join_courses(entries, records.courses, "semester_id").createOrReplaceTempView(
        "semester_entries"
    )
    for function in SEMESTER_FUNCTIONS:
        function.register(entries.sparkSession)


def check_semester_functions(records: Catalog) -> DataFrame:
    """Check each semester's SQL functions: student count against program enrolments, top mark and fees against 100.

    The library doesn't register ``semester_fees``, so that function is reported as missing unless the caller does. A
    semester without a year is expected to have a null top mark and null fees.
    """
    register_semester_functions(records)
    program_counts = records.program_enrolments.groupBy("semester_id").agg(
        F.count_distinct("student_id").alias("n")
    )
    semester_counts = records.semesters.join(program_counts, "semester_id", "left")
    expected_counts = semester_counts.select(
        "semester_id", F.coalesce("n", F.lit(0)).cast("string").alias("expected")
    )
    expected_100 = records.semesters.select(
        "semester_id", F.when(F.col("acad_year").isNotNull(), "100").alias("expected")
    )
    return reconcile_functions(
        {
            "semester_students": expected_counts,
            "semester_top_mark": expected_100,
            "semester_fees": expected_100,
        }
    )


def _get_first_and_last_versions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each enrolment's earliest and latest versions as the structs ``first`` and ``last``."""
    first, last = (
        agg_fn(F.struct(*VERSION_ORDER, *columns)).dropFields(*VERSION_ORDER)
        for agg_fn in (F.min, F.max)
    )
    return feed.groupBy(*ENROLMENT_KEY).agg(first.alias("first"), last.alias("last"))


def _with_check_name(name: str, result: DataFrame) -> DataFrame:
    return result.select(F.lit(name).alias("check_name"), "*")
