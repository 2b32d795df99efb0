"""Source tables and shared helper views for the university jobs.

A *subject* is a unit of study, and a *course* is one offering of it in a semester. The tables are raw extracts with
no constraints enforced, so rows with orphaned foreign keys have no match in joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import int_percent, rounded_ratio
from tallyhouse.operators.aggregates import success_rate
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.merge import latest_rows
from tallyhouse.operators.sizing import fits_broadcast
from tallyhouse.sources.catalog import Catalog

# Enrolments are keyed by student and course. If the feed has several versions, the latest by VERSION_ORDER is used.
ENROLMENT_KEY = ("student_id", "course_id")
VERSION_ORDER = ("recorded_at", "entry_id")

MARK_RANGE = (0, 100)
RATING_RANGE = (1, 6)
PASS_MARK = 50


def open_records(spark: SparkSession, data_dir: str) -> Catalog:
    """Return a catalog of the Parquet tables in ``data_dir`` and the helper views."""
    return Catalog.from_parquet(spark, data_dir).extended(HELPER_VIEWS)


def null_if_out_of_range(col_name: str, bounds: tuple[int, int]) -> Column:
    """Replace values outside the inclusive ``bounds`` with null."""
    return F.when(F.col(col_name).between(*bounds), F.col(col_name)).alias(col_name)


def get_latest_results(enrolments: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Deduplicate enrolments, returning the key and ``value_cols`` from the latest version of each."""
    # Filter null keys up front. A later join would push this filter into only one of two branches, preventing shuffle reuse.
    with_keys = enrolments.where("student_id IS NOT NULL AND course_id IS NOT NULL")
    versions = with_keys.select(*ENROLMENT_KEY, *VERSION_ORDER, *value_cols)
    return latest_rows(versions, ENROLMENT_KEY, VERSION_ORDER).drop(*VERSION_ORDER)


def get_filtered_marks(
    records: Catalog, courses: DataFrame, students: DataFrame | None = None
) -> DataFrame:
    """Return the ``marks`` view for the given courses and students, filtering before deduplication.

    This avoids shuffling unrelated rows. If the course or student IDs are too large to broadcast, a Bloom filter
    drops nearly all non-matching rows at scan time.
    """
    filter_dfs = {"course_id": courses, "student_id": students}
    ids_by_key = {
        key: df.select(key) for key, df in filter_dfs.items() if df is not None
    }
    enrolments = records.course_enrolments
    for key, ids in ids_by_key.items():
        enrolments = (
            enrolments
            if fits_broadcast(ids)
            else apply_bloom_filter(enrolments, ids, [key])
        )
    for key, ids in ids_by_key.items():
        enrolments = join_lookup(enrolments, ids, key, "left_semi")
    return get_latest_results(enrolments, null_if_out_of_range("mark", MARK_RANGE))


def join_courses(enrolments: DataFrame, courses: DataFrame, *columns: str) -> DataFrame:
    """Inner join enrolments to ``courses``, adding ``columns``. ``courses`` must have one row per course."""
    return join_lookup(enrolments, courses.select("course_id", *columns), "course_id")


def get_enrolment_entries(
    records: Catalog, courses: DataFrame, *columns: str
) -> DataFrame:
    """Return enrolments in ``courses``, including all versions and duplicates, for jobs that count distinct students."""
    return join_courses(
        records.course_enrolments.select(*ENROLMENT_KEY), courses, *columns
    )


def compute_pass_stats(
    marks: DataFrame, group_cols: list[str], pass_mark: int = PASS_MARK
) -> DataFrame:
    """Compute ``attempts``, ``passes`` and the pass ``rate`` for each group with at least one mark."""
    counts = success_rate(
        marks, group_cols, F.col("mark").isNotNull(), F.col("mark") >= pass_mark
    )
    return counts.where(F.col("attempts") > 0).withColumnRenamed("successes", "passes")


def compute_mean_marks(
    marks: DataFrame, group_cols: list[str], min_marks: int
) -> DataFrame:
    """Compute ``n_marks`` and the exactly rounded ``avg_mark`` for each group with at least ``min_marks`` marks."""
    mean = rounded_ratio(F.sum("mark"), F.count("mark"))
    means = marks.groupBy(*group_cols).agg(
        F.count("mark").alias("n_marks"), mean.alias("avg_mark")
    )
    return means.where(F.col("n_marks") >= min_marks)


def academic_standing(attempts: Column, passes: Column) -> Column:
    """Return Probation for multiple attempts with no passes, Good for an integer pass percentage above 50, else Referral."""
    return (
        F.when((passes == 0) & (attempts > 1), "Probation")
        .when(int_percent(passes, attempts) > 50, "Good")
        .otherwise("Referral")
    )


def _persons(records: Catalog) -> DataFrame:
    return records.people.selectExpr(
        "person_id", "campus_no", "full_name AS name", "email", "is_student"
    )


def _student_types(records: Catalog) -> DataFrame:
    return records.people.selectExpr("person_id AS student_id", "stype")


def _units(records: Catalog) -> DataFrame:
    return records.orgunits.selectExpr("unit_code", "unit_type", "long_name AS unit")


def _degrees(records: Catalog) -> DataFrame:
    return records.programs.selectExpr(
        "program_id",
        "program_code AS code",
        "program_name AS name",
        "offered_by AS unit_code",
    )


def _terms(records: Catalog) -> DataFrame:
    return records.semesters.selectExpr(
        "semester_id",
        "acad_year AS year",
        "term",
        "semester_name AS semester",
        "start_date AS starts",
    )


def _subject_versions(records: Catalog) -> DataFrame:
    return records.subjects.selectExpr(
        "subject_id",
        "subject_code AS code",
        "subject_name AS name",
        "uoc",
        "offered_by AS unit_code",
    )


def _course_subjects(records: Catalog) -> DataFrame:
    return records.courses.join(records.subject_versions, "subject_id")


def _course_terms(records: Catalog) -> DataFrame:
    return records.courses.join(records.terms, "semester_id")


def _offerings(records: Catalog) -> DataFrame:
    return records.course_terms.join(records.subject_versions, "subject_id")


def _program_terms(records: Catalog) -> DataFrame:
    return records.program_enrolments.join(records.terms, "semester_id")


def _marks(records: Catalog) -> DataFrame:
    return get_latest_results(
        records.course_enrolments, null_if_out_of_range("mark", MARK_RANGE)
    )


def _affiliations(records: Catalog) -> DataFrame:
    return records.people.select("person_id", F.inline("affiliations"))


def _classes(records: Catalog) -> DataFrame:
    return records.courses.select("course_id", F.inline("classes"))


def _variations(records: Catalog) -> DataFrame:
    exploded = records.program_enrolments.select(
        "enrolment_id", "student_id", "program_id", F.posexplode("variations")
    )
    return exploded.select("enrolment_id", "pos", "student_id", "program_id", "col.*")


def _streams(records: Catalog) -> DataFrame:
    return records.program_enrolments.select("enrolment_id", F.inline("streams"))


def _owners(records: Catalog) -> DataFrame:
    return records.orgunits.select("unit_code", F.explode("owners").alias("owner"))


HELPER_VIEWS = {
    # Source tables with columns renamed for the reports.
    "persons": _persons,
    "student_types": _student_types,
    "units": _units,
    "degrees": _degrees,
    "terms": _terms,
    "subject_versions": _subject_versions,
    # The subsets of people referenced by other tables.
    "students": lambda records: records.people.where("is_student"),
    "staff": lambda records: records.people.where("is_staff"),
    # Inner joins of courses to subjects, semesters or both, and of program enrolments to semesters.
    "course_subjects": _course_subjects,
    "course_terms": _course_terms,
    "offerings": _offerings,
    "program_terms": _program_terms,
    # The latest mark per enrolment; out-of-range marks become null.
    "marks": _marks,
    # Array columns exploded into rows.
    "affiliations": _affiliations,
    "classes": _classes,
    "variations": _variations,
    "streams": _streams,
    "owners": _owners,
}
