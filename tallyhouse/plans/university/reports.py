"""The twelve standard reports. ``records`` is a catalog with the helper views, as returned by ``open_records``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import (
    cohort_share,
    filter_parents_by_thresholds,
    pivot_max,
)
from tallyhouse.operators.joins import find_entities_with_all_items, relational_divide
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.nesting import explode_struct_array
from tallyhouse.operators.ranking import argmax_rows, top_k_with_ties
from tallyhouse.plans.university.records import (
    PASS_MARK,
    academic_standing,
    get_enrolment_entries,
    get_filtered_marks,
    compute_mean_marks,
    compute_pass_stats,
)
from tallyhouse.sources.catalog import Catalog


def rooms_used(
    records: Catalog, room_type: str, code: str, year: int, term: str
) -> DataFrame:
    """Return the distinct rooms of ``room_type`` used by a subject code's classes in a semester."""
    courses = _filter_by_term(records.offerings, year, term).where(
        F.col("code") == code
    )
    rooms = explode_struct_array(
        courses, "classes", ["room_no", "room_name", "room_type"]
    )
    return (
        rooms.where((F.col("room_type") == room_type) & F.col("room_no").isNotNull())
        .drop("room_type")
        .distinct()
    )


def teachers_of(records: Catalog, student_name: str) -> DataFrame:
    """Return the staff of all courses a student took. The job fails if the name matches multiple students."""
    matches = records.persons.where(
        F.col("is_student") & (F.col("name") == student_name)
    )
    ambiguity_error = F.raise_error(F.lit(f"Several students are named {student_name}"))
    student_id = matches.agg(
        F.when(F.count("*") > 1, ambiguity_error).otherwise(F.max("person_id"))
    ).scalar()
    course_ids = (
        records.course_enrolments.where(F.col("student_id") == student_id)
        .select("course_id")
        .distinct()
    )
    staff = (
        join_lookup(records.course_staff, course_ids, "course_id", "left_semi")
        .select("staff_id")
        .distinct()
    )
    return _join_persons(records, staff, "staff_id").select("campus_no", "name")


def co_enrolled(
    records: Catalog, codes: Sequence[str], stype: str = "intl"
) -> DataFrame:
    """Return the students of type ``stype`` who took all the given subject codes in the same semester."""
    courses = records.offerings.where(F.col("code").isin(*codes))
    enrolments = get_enrolment_entries(records, courses, "semester_id", "code")
    students = _filter_by_student_type(
        records,
        find_entities_with_all_items(
            enrolments, "student_id", "semester_id", "code", codes
        ),
        stype,
    )
    return (
        _join_persons(records, students, "student_id")
        .select("campus_no", "name")
        .distinct()
    )


def cohort_programs(
    records: Catalog, stype: str = "intl", bounds: tuple[int, int] = (30, 70)
) -> DataFrame:
    """Return the programs whose integer percentage of ``stype`` students is within ``bounds``."""
    members = records.program_enrolments.select("program_id", "student_id").distinct()
    with_stype = members.join(
        records.student_types.where(F.col("stype") == stype), "student_id", "left"
    )
    shares = cohort_share(
        with_stype, ["program_id"], "student_id", F.col("stype").isNotNull()
    )
    matching_programs = shares.where(
        F.col("cohort_pct").between(*bounds) & (F.col("n_cohort") > 0)
    )
    return (
        records.degrees.join(matching_programs, "program_id", "left_semi")
        .select("code", "name")
        .distinct()
    )


def best_minimum(records: Catalog, more_than: int = 20) -> DataFrame:
    """Return the courses with the highest minimum mark among those with more than ``more_than`` marks."""
    stats = records.marks.groupBy("course_id").agg(
        F.count("mark").alias("n_marks"), F.min("mark").alias("lowest")
    )
    top_courses = argmax_rows(stats.where(F.col("n_marks") > more_than), [], "lowest")
    return records.offerings.join(top_courses, "course_id", "left_semi").select(
        "code", "name", "semester"
    )


def headcounts(
    records: Catalog, year: int, term: str, stream: str, unit: str, program_code: str
) -> DataFrame:
    """Compute three distinct student counts in a single pass over a semester's enrolments.

    ``num1`` counts local students majoring in ``stream``, ``num2`` international students in programs offered directly
    by ``unit``, and ``num3`` all students in programs with ``program_code``.
    """
    programs = records.degrees.join(records.units, "unit_code", "left")
    enrolments = _filter_by_term(records.program_terms, year, term).join(
        programs, "program_id", "left"
    )
    student_flags = enrolments.groupBy("student_id").agg(
        F.bool_or(F.array_contains("streams.stream_name", stream)).alias("in_stream"),
        F.bool_or(F.col("unit") == unit).alias("in_unit"),
        F.bool_or(F.col("code") == program_code).alias("in_program"),
    )
    return student_flags.join(records.student_types, "student_id", "left").agg(
        F.count_if(F.col("in_stream") & (F.col("stype") == "local")).alias("num1"),
        F.count_if(F.col("in_unit") & (F.col("stype") == "intl")).alias("num2"),
        F.count_if("in_program").alias("num3"),
    )


def role_holders(
    records: Catalog, role: str = "Dean", unit_type: str = "Faculty"
) -> DataFrame:
    """Return current and past holders of a primary ``role`` in a ``unit_type`` who have taught, with subject counts."""
    primary_roles = records.affiliations.where(
        (F.col("role_name") == role) & F.col("is_primary")
    )
    unit_roles = primary_roles.join(
        records.units.where(F.col("unit_type") == unit_type), "unit_code"
    )
    appointments = unit_roles.selectExpr(
        "person_id AS staff_id", "start_date AS starting", "unit AS school"
    ).distinct()
    subject_counts = (
        join_lookup(
            records.course_staff,
            appointments.select("staff_id").distinct(),
            "staff_id",
            "left_semi",
        )
        .select("staff_id", "course_id")
        .distinct()
        .join(records.course_subjects, "course_id")
        .groupBy("staff_id")
        .agg(F.count_distinct("subject_id").alias("num_subjects"))
    )
    holders = _join_persons(records, subject_counts, "staff_id").join(
        appointments, "staff_id"
    )
    return holders.select("name", "school", "email", "starting", "num_subjects")


def popular_subjects(
    records: Catalog, min_offerings: int = 20, min_students: int = 20
) -> DataFrame:
    """Return the subjects with at least ``min_offerings`` courses that each had at least ``min_students`` students."""
    popular = filter_parents_by_thresholds(
        records.courses,
        records.course_enrolments,
        "subject_id",
        "course_id",
        "student_id",
        min_offerings,
        min_students,
    )
    subjects = records.subject_versions.join(popular, "subject_id", "left_semi")
    return subjects.select(F.concat("code", F.lit(" "), "name").alias("subject"))


def peak_years(records: Catalog, stype: str = "intl") -> DataFrame:
    """Return the years in which each unit's directly offered programs had the most students of type ``stype``."""
    enrolments = records.program_terms.join(records.degrees, "program_id").join(
        records.units, "unit_code", "left_semi"
    )
    students = _filter_by_student_type(
        records, enrolments.select("unit_code", "year", "student_id").distinct(), stype
    )
    counts = students.groupBy("unit_code", "year").agg(F.count("*").alias("num"))
    return (
        argmax_rows(counts, ["unit_code"], "num")
        .join(records.units, "unit_code")
        .select("year", "num", "unit")
    )


def top_students(
    records: Catalog, year: int, term: str, min_marks: int = 3, k: int = 10
) -> DataFrame:
    """Return a semester's top ``k`` students by rounded mean mark in descending order, including ties."""
    marks = get_filtered_marks(records, _get_courses_in_term(records, year, term))
    top_k = top_k_with_ties(
        compute_mean_marks(marks, ["student_id"], min_marks), "avg_mark", k
    )
    students = _join_persons(records, top_k, "student_id").select(
        "campus_no", "name", "avg_mark"
    )
    return students.orderBy(F.desc("avg_mark"), "campus_no")


def intake_standing(
    records: Catalog, year: int, term: str, intake: str, pass_mark: int = PASS_MARK
) -> DataFrame:
    """Return the end-of-semester academic standing of students whose campus number starts with ``intake``."""
    in_intake = F.col("campus_no").cast("string").startswith(intake)
    students = records.persons.where(in_intake).withColumnRenamed(
        "person_id", "student_id"
    )
    counts = compute_pass_stats(
        get_filtered_marks(
            records, _get_courses_in_term(records, year, term), students
        ),
        ["student_id"],
        pass_mark,
    )
    standing = academic_standing(F.col("attempts"), F.col("passes")).alias(
        "academic_standing"
    )
    return counts.join(students, "student_id").select("campus_no", "name", standing)


def pass_rates(
    records: Catalog,
    code_prefix: str,
    years: tuple[int, int],
    terms: Sequence[str] = ("S1", "S2"),
    pass_mark: int = PASS_MARK,
) -> DataFrame:
    """Pivot yearly pass rates by term for codes with ``code_prefix`` offered in all ``terms`` throughout ``years``.

    Includes every year with marks, formatted as two digits. If a term has multiple courses, the highest rate is used.
    """
    in_terms = F.col("term").isin(*terms)
    has_prefix = F.col("code").startswith(code_prefix)
    offerings = records.offerings.where(has_prefix & in_terms).select(
        "course_id", "code", "name", "year", "term"
    )
    required_terms = records.terms.where(
        F.col("year").between(*years) & in_terms
    ).select("year", "term")
    regular_offerings = offerings.join(
        relational_divide(offerings, required_terms, ["code"]), "code", "left_semi"
    )
    courses = records.courses.join(
        records.subject_versions.where(has_prefix), "subject_id", "left_semi"
    )
    rates = compute_pass_stats(
        get_filtered_marks(records, courses), ["course_id"], pass_mark
    )
    with_rates = regular_offerings.join(rates, "course_id").withColumn(
        "year", F.substr(F.col("year").cast("string"), F.lit(3))
    )
    rate_cols = {term: f"{term.lower()}_ps_rate" for term in terms}
    return pivot_max(
        with_rates, ["code", "name", "year"], "term", rate_cols, "rate"
    ).orderBy("code", "name", "year")


def _filter_by_term(df: DataFrame, year: int, term: str) -> DataFrame:
    return df.where((F.col("year") == year) & (F.col("term") == term))


def _get_courses_in_term(records: Catalog, year: int, term: str) -> DataFrame:
    """Return a semester's courses, using a semi join so Spark knows the result is no larger than ``courses``."""
    return records.courses.join(
        _filter_by_term(records.terms, year, term), "semester_id", "left_semi"
    )


def _filter_by_student_type(records: Catalog, df: DataFrame, stype: str) -> DataFrame:
    return df.join(
        records.student_types.where(F.col("stype") == stype), "student_id", "left_semi"
    )


def _join_persons(records: Catalog, df: DataFrame, id_column: str) -> DataFrame:
    return df.join(records.persons.withColumnRenamed("person_id", id_column), id_column)
