"""Enrolment and teaching metrics: headcounts, attrition, subject combinations and teaching loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import int_percent
from tallyhouse.operators.aggregates import count_distinct_members
from tallyhouse.operators.joins import self_join_within_group
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.sketches import (
    build_hll_sketches,
    estimate_distinct,
    estimate_overlaps,
)
from tallyhouse.plans.university.records import (
    ENROLMENT_KEY,
    RATING_RANGE,
    get_enrolment_entries,
    get_latest_results,
    join_courses,
    null_if_out_of_range,
)
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore


def lapsed_students(records: Catalog) -> DataFrame:
    """Find students enrolled in a program in one year but not the next, provided the next year is in the calendar."""
    enrolled_years = records.program_terms.groupBy("student_id", "program_id").agg(
        F.collect_set("year").alias("years")
    )
    next_year = F.col("year") + 1
    return (
        enrolled_years.withColumn("year", F.explode("years"))
        .where(
            ~F.array_contains("years", next_year)
            & F.array_contains(_collect_calendar_years(records), next_year)
        )
        .drop("years")
    )


def courses_without_program(records: Catalog) -> DataFrame:
    """Find the semesters in which a student took courses for credit without a program enrolment."""
    join_keys = ["student_id", "semester_id"]
    enrolments = records.course_enrolments.select(*ENROLMENT_KEY).distinct()
    for_credit = join_courses(
        enrolments,
        records.course_subjects.where(F.col("uoc") > 0),
        "semester_id",
        "uoc",
    )
    study_loads = for_credit.groupBy(*join_keys).agg(
        F.count("*").alias("n_courses"), F.sum("uoc").alias("uoc")
    )
    return study_loads.join(
        records.program_enrolments.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def program_mix_by_year(records: Catalog) -> DataFrame:
    """Count local and international students per program and academic year, including combinations with no students."""
    students = records.program_terms.select(
        "program_id", "year", "student_id"
    ).distinct()
    counts = (
        students.join(records.student_types, "student_id", "left")
        .groupBy("program_id", "year")
        .agg(
            F.count("*").alias("n_students"),
            F.count_if(F.col("stype") == "local").alias("n_local"),
            F.count_if(F.col("stype") == "intl").alias("n_intl"),
        )
    )
    programs_with_years = records.programs.select(
        "program_id", _collect_calendar_years(records).alias("years")
    )
    program_years = programs_with_years.select(
        "program_id", F.explode("years").alias("year")
    )
    filled_counts = program_years.join(counts, ["program_id", "year"], "left").fillna(0)
    return filled_counts.withColumn("intl_pct", int_percent("n_intl", "n_students"))


def subject_combinations(records: Catalog) -> DataFrame:
    """Count total and international students for each pair of subject codes taken in the same semester."""
    enrolments = get_enrolment_entries(
        records, records.course_subjects, "semester_id", "code"
    )
    student_subjects = materialize(
        enrolments.select("student_id", "semester_id", "code").distinct()
    )
    subject_pairs = self_join_within_group(
        student_subjects, ["student_id", "semester_id"], "code"
    )
    intl_students = records.student_types.where(F.col("stype") == "intl")
    return (
        subject_pairs.selectExpr("a.code AS code_a", "b.code AS code_b", "student_id")
        .distinct()
        .join(intl_students, "student_id", "left")
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("n_students"), F.count("stype").alias("n_intl"))
    )


def teaching_load(records: Catalog) -> DataFrame:
    """Return each staff member's distinct course, subject and student counts, and mean rating across enrolments."""
    enrolments = materialize(
        get_latest_results(
            records.course_enrolments, null_if_out_of_range("stueval", RATING_RANGE)
        )
    )
    assignments = records.course_staff.select("staff_id", "course_id").distinct()
    assignments = materialize(
        assignments.join(records.courses.select("course_id", "subject_id"), "course_id")
    )
    rating_aggs = [F.sum("stueval").alias("stars"), F.count("stueval").alias("votes")]
    staff_metrics = (
        join_lookup(
            assignments,
            enrolments.groupBy("course_id").agg(*rating_aggs),
            "course_id",
            "left",
        )
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("n_courses"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.try_divide(F.sum("stars"), F.sum("votes")).alias("mean_rating"),
        )
    )
    student_counts = count_distinct_members(
        assignments, enrolments, "staff_id", "course_id", "student_id", "n_students"
    )
    staff = records.people.where("is_staff").select(
        F.col("person_id").alias("staff_id")
    )
    count_cols = ["n_courses", "n_subjects", "n_students"]
    joined = staff.join(staff_metrics, "staff_id", "left").join(
        student_counts, "staff_id", "left"
    )
    return joined.select("staff_id", *count_cols, "mean_rating").fillna(0, count_cols)


def estimate_unit_headcounts(records: Catalog, output_dir: str) -> DataFrame:
    """Estimate each teaching unit's distinct student count per year, and across all years as period ``all``.

    Publishes one HLL sketch per unit and year to the ``student_sketches`` table. All estimates are derived from that
    table, so other year ranges can be computed later without rescanning the enrolments.
    """
    group_keys = ["unit_code", "year"]
    enrolments = get_enrolment_entries(
        records, records.offerings.dropna(subset=group_keys), *group_keys
    )
    tables = {
        "student_sketches": build_hll_sketches(enrolments, group_keys, "student_id")
    }
    sketches = (
        TableStore(enrolments.sparkSession, output_dir)
        .publish(tables)
        .read("student_sketches")
    )
    period_sketches = sketches.withColumn(
        "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    )
    return estimate_distinct(period_sketches, ["unit_code", "period"], "n_students")


def estimate_retention(records: Catalog) -> DataFrame:
    """For each pair of years, estimate how many students were enrolled in a program in either year and in both."""
    return estimate_overlaps(
        records.program_terms.dropna(subset=["year"]), "year", "student_id"
    )


def _collect_calendar_years(records: Catalog) -> Column:
    return records.terms.agg(F.collect_set("year")).scalar()
