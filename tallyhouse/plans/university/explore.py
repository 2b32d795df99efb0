"""Exploratory queries on the university records, each demonstrating one operator on full tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import int_percent, rounded_ratio
from tallyhouse.operators import aggregates, joins, merge, ranking
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.nesting import explode_struct_array
from tallyhouse.operators.skew import join_large_lookup
from tallyhouse.plans.university.progress import TERMS
from tallyhouse.plans.university.records import (
    PASS_MARK,
    VERSION_ORDER,
    open_records,
    compute_pass_stats,
    join_courses,
)
from tallyhouse.sources.catalog import read_table, register_views
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore


def exported_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subjects, including multi-line syllabuses, to CSV and read them back."""
    tables = {"subjects": read_table(spark, data_dir, "subjects")}
    return (
        TableStore(spark, create_scratch_folder(spark, "export"))
        .publish(tables, {"subjects": "csv"})
        .read("subjects")
    )


def exported_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staff records as nested JSON and read them back, flattened to one row per role."""
    staff = (
        read_table(spark, data_dir, "people")
        .where("is_staff")
        .select("person_id", "full_name", "affiliations")
    )
    published = TableStore(spark, create_scratch_folder(spark, "export")).publish(
        {"staff": staff}, {"staff": "json"}
    )
    return published.read("staff").select(
        "person_id", "full_name", F.inline("affiliations")
    )


def room_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct timetabled rooms into a table whose schema defaults ``bookable`` to true."""
    courses = read_table(spark, data_dir, "courses")
    rooms = (
        explode_struct_array(courses, "classes", ["room_no", "room_type", "capacity"])
        .dropna(subset=["room_no"])
        .distinct()
    )
    with TableStore(spark, create_scratch_folder(spark, "rooms")).transaction() as txn:
        schema = "room_no string, room_type string, capacity bigint, bookable boolean"
        txn.create("rooms", schema, defaults={"bookable": True})
        return txn.append("rooms", rooms)


def class_sizes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of non-empty courses and the largest class size per year, using layered SQL views."""
    records = open_records(spark, data_dir)
    register_views({"marks": records.marks, "course_terms": records.course_terms})
    spark.sql(
        """CREATE OR REPLACE TEMPORARY VIEW class_sizes (course, year, n_students) AS
           SELECT course_id, year, n FROM (SELECT course_id, count(*) AS n FROM marks GROUP BY course_id)
           JOIN course_terms USING (course_id)"""
    )
    return spark.sql(
        "SELECT year, count(*) AS n_courses, max(n_students) AS largest FROM class_sizes GROUP BY year"
    )


def student_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all known students, plus the earliest entry for each student found only in the enrolment feed."""
    records = open_records(spark, data_dir)
    known_students = records.people.where("is_student").selectExpr(
        "person_id AS student_id",
        "CAST(NULL AS timestamp_ntz) AS recorded_at",
        "CAST(NULL AS bigint) AS entry_id",
    )
    feed_entries = records.course_enrolments.select(*known_students.columns)
    return merge.insert_if_absent(
        known_students, feed_entries, ["student_id"], VERSION_ORDER
    )


def feed_without_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment feed, excluding entries for staff members."""
    records = open_records(spark, data_dir)
    staff = records.people.where("is_staff").selectExpr("person_id AS student_id")
    return merge.delete_by_key(records.course_enrolments, staff)


def borderline_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed entries that are 1 to 5 marks below the pass mark, or have a passing mark but a failing grade."""
    is_near_pass = F.col("mark").between(PASS_MARK - 5, PASS_MARK - 1)
    has_grade_mismatch = (F.col("mark") >= PASS_MARK) & F.col("grade").isin("FL", "UF")
    return read_table(spark, data_dir, "course_enrolments").where(
        is_near_pass | has_grade_mismatch
    )


def subjects_with_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects whose prerequisite text contains an "or" condition."""
    subjects = read_table(spark, data_dir, "subjects").select(
        "subject_id", "subject_code", "prereq_text"
    )
    return subjects.where(F.col("prereq_text").like("% or %"))


def teaching_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject code, semester, staff name and role for each teaching assignment."""
    records = open_records(spark, data_dir)
    names = records.people.selectExpr("person_id AS staff_id", "full_name")
    roster = records.course_staff.join(records.offerings, "course_id").join(
        names, "staff_id"
    )
    return roster.select("code", "semester", "full_name", "role_name")


def staff_supervisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member with their supervisor's name, or null if there is no known supervisor."""
    people = read_table(spark, data_dir, "people")
    supervisors = people.selectExpr(
        "person_id AS supervisor_id", "full_name AS supervisor"
    )
    staff = people.where("is_staff").select("person_id", "full_name", "supervisor_id")
    supervisor_lookup = supervisors.join(
        staff.select("supervisor_id").distinct(), "supervisor_id", "left_semi"
    )
    enriched_staff = join_large_lookup(
        staff, supervisor_lookup, "supervisor_id", "left", row_id="person_id"
    )
    return enriched_staff.select("person_id", "full_name", "supervisor")


def courses_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per subject. The count is null for subjects that were never offered."""
    records = open_records(spark, data_dir)
    counts = records.courses.groupBy("subject_id").agg(F.count("*").alias("n_courses"))
    return counts.join(records.subjects, "subject_id", "right").select(
        "subject_id", "subject_code", "n_courses"
    )


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct student, teacher and program counts in one row, using scalar subqueries to avoid a join."""
    records = open_records(spark, data_dir)
    return records.course_enrolments.agg(
        F.count_distinct("student_id").alias("n_students")
    ).select(
        "n_students",
        records.course_staff.agg(F.count_distinct("staff_id"))
        .scalar()
        .alias("n_teachers"),
        records.program_enrolments.agg(F.count_distinct("program_id"))
        .scalar()
        .alias("n_programs"),
    )


def people_who_taught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who are on the staff of at least one course."""
    records = open_records(spark, data_dir)
    teachers = records.course_staff.selectExpr("staff_id AS person_id").distinct()
    return records.persons.join(teachers, "person_id", "left_semi").select(
        "person_id", "name"
    )


def active_program_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return program enrolments where the student took a course in the same semester."""
    records = open_records(spark, data_dir)
    join_keys = ["student_id", "semester_id"]
    enrolments = records.program_enrolments.select("enrolment_id", *join_keys)
    feed = apply_bloom_filter(records.course_enrolments, enrolments, ["student_id"])
    candidates = apply_bloom_filter(
        join_courses(feed, records.courses, "semester_id"), enrolments, join_keys
    )
    return enrolments.join(
        candidates.select(*join_keys).distinct(), join_keys, "left_semi"
    ).select(enrolments.columns)


def unstaffed_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return courses with no assigned staff."""
    records = open_records(spark, data_dir)
    staffed_course_ids = records.course_staff.select("course_id").distinct()
    return records.courses.join(staffed_course_ids, "course_id", "left_anti").select(
        "course_id", "subject_id", "semester_id"
    )


def heavy_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with above-average units of credit."""
    subjects = read_table(spark, data_dir, "subjects").select(
        "subject_id", "subject_code", "uoc"
    )
    return subjects.where(F.col("uoc") > subjects.agg(F.avg("uoc")).scalar())


def convenors_who_tutor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff who were both a convenor and a tutor in the same semester."""
    records = open_records(spark, data_dir)
    assignments = records.course_staff.distinct().join(records.courses, "course_id")
    return joins.find_entities_with_all_items(
        assignments, "staff_id", "semester_id", "role_name", ["Convenor", "Tutor"]
    )


def yearly_subject_codes(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = (2003, 2012)
) -> DataFrame:
    """Return subject codes offered in every recorded year of the inclusive ``years`` range."""
    records = open_records(spark, data_dir)
    return joins.relational_divide(
        records.offerings,
        records.terms.where(F.col("year").between(*years)).select("year"),
        ["code"],
    )


def program_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (student, program) pairs across all program enrolments."""
    return (
        read_table(spark, data_dir, "program_enrolments")
        .select("student_id", "program_id")
        .distinct()
    )


def course_mark_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, minimum, maximum and mean of the marks for each course in the feed."""
    return (
        open_records(spark, data_dir)
        .marks.groupBy("course_id")
        .agg(
            F.count("mark").alias("n_marks"),
            F.min("mark").alias("lowest"),
            F.max("mark").alias("highest"),
            F.avg("mark").alias("mean"),
        )
    )


def program_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct students per program."""
    enrolments = read_table(spark, data_dir, "program_enrolments")
    return enrolments.groupBy("program_id").agg(
        F.count_distinct("student_id").alias("n_students")
    )


def much_amended_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments with more than two versions in the feed."""
    feed = read_table(spark, data_dir, "course_enrolments")
    version_counts = feed.groupBy("student_id", "course_id").agg(
        F.count_distinct("entry_id").alias("n_versions")
    )
    return version_counts.where(F.col("n_versions") > 2)


def international_share_by_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer percentage of program students who are international, per semester."""
    records = open_records(spark, data_dir)
    students = records.program_enrolments.select("semester_id", "student_id").distinct()
    students_with_type = students.join(records.student_types, "student_id", "left")
    return aggregates.cohort_share(
        students_with_type, ["semester_id"], "student_id", F.col("stype") == "intl"
    )


def student_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts, passes and pass rate for each student with a mark."""
    return compute_pass_stats(open_records(spark, data_dir).marks, ["student_id"])


def team_taught_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects with at least three courses that each had at least two teachers."""
    records = open_records(spark, data_dir)
    return aggregates.filter_parents_by_thresholds(
        records.courses,
        records.course_staff,
        "subject_id",
        "course_id",
        "staff_id",
        min_children=3,
        min_members=2,
    )


def best_marks_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest mark per subject, pivoted to one column per term."""
    records = open_records(spark, data_dir)
    max_marks = (
        records.marks.groupBy("course_id")
        .agg(F.max("mark").alias("mark"))
        .join(records.course_terms, "course_id")
    )
    return aggregates.pivot_max(
        max_marks,
        ["subject_id"],
        "term",
        {term: term.lower() for term in TERMS},
        "mark",
    )


def course_prize_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students with the highest mark in each course, including ties."""
    return ranking.argmax_rows(
        open_records(spark, data_dir).marks, ["course_id"], "mark"
    )


def highest_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolments with the highest mark overall, including ties."""
    return ranking.argmax_rows(open_records(spark, data_dir).marks, [], "mark")


def busiest_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten staff members by course count, including ties."""
    assignments = read_table(spark, data_dir, "course_staff")
    course_counts = assignments.groupBy("staff_id").agg(
        F.count_distinct("course_id").alias("n_courses")
    )
    return ranking.top_k_with_ties(course_counts, "n_courses", 10)


def address_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ``name <email>`` label for each person. The label is null if either field is null."""
    label = F.concat("full_name", F.lit(" <"), "email", F.lit(">"))
    return read_table(spark, data_dir, "people").select(
        "person_id", label.alias("label")
    )


def mean_credit_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean subject credit per org unit, with exact rounding to two decimal places."""
    mean_uoc = rounded_ratio(F.sum("uoc"), F.count("uoc"), precision=12)
    return (
        read_table(spark, data_dir, "subjects")
        .groupBy("offered_by")
        .agg(mean_uoc.alias("mean_uoc"))
    )


def marking_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integer percentage of enrolments that have a mark, per course."""
    marked_pct = int_percent(F.count("mark"), F.count("*"))
    return (
        open_records(spark, data_dir)
        .marks.groupBy("course_id")
        .agg(marked_pct.alias("marked_pct"))
    )


def entry_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed entry as enrolled, passed or failed. Entries with a grade but no mark get a null state."""
    state = (
        F.when(F.col("grade").isNull(), "enrolled")
        .when(F.col("mark") >= PASS_MARK, "passed")
        .when(F.col("mark") < PASS_MARK, "failed")
    )
    return read_table(spark, data_dir, "course_enrolments").select(
        "entry_id", state.alias("state")
    )
