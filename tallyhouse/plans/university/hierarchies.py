"""Hierarchy queries over supervisors, org units, subject versions and prerequisites, all of which may have cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import cohort_share
from tallyhouse.operators.graphs import (
    find_roots,
    sum_path_weights,
    connected_components,
    shortest_paths,
)
from tallyhouse.operators.joins import aggregate_for_skew_join
from tallyhouse.plans.university.records import get_enrolment_entries
from tallyhouse.sources.catalog import Catalog

# Matches a subject code in free text: four uppercase letters and four digits that are not part of a longer word.
_SUBJECT_CODE_PATTERN = "(?<![A-Za-z0-9])[A-Z]{4}[0-9]{4}(?![A-Za-z0-9])"


def extract_prerequisite_codes() -> Column:
    """Extract the distinct subject codes from ``prereq_text``, ignoring words such as "or"."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.coalesce("prereq_text", F.lit("")), F.lit(_SUBJECT_CODE_PATTERN), 0
        )
    )


def supervisor_chains(people: DataFrame) -> DataFrame:
    """Find the root of each staff member's supervisor chain and count their direct and indirect reports.

    ``status`` is ``rooted`` if the root has no supervisor, ``broken`` if the root's supervisor is not a staff member,
    and ``loop`` if the chain leads to a cycle and has no root.
    """
    staff = people.where("is_staff").selectExpr(
        "person_id AS node", "supervisor_id AS parent"
    )
    # Chains without a root join to their own row to avoid skew from null join keys.
    chains = find_roots(staff).join(
        staff.toDF("top", "above_top"), F.coalesce("end", "node") == F.col("top")
    )
    status = (
        F.when(F.col("end").isNull(), "loop")
        .when(F.col("above_top").isNull(), "rooted")
        .otherwise("broken")
    )
    return chains.select(
        F.col("node").alias("person_id"),
        status.alias("status"),
        F.col("end").alias("top_id"),
        F.col("steps").alias("depth"),
        "n_below",
    )


def unit_rollup(records: Catalog) -> DataFrame:
    """Roll up unit, program, student and international student counts over each org unit and its descendants."""
    units = records.orgunits.select("unit_code")
    ownership = records.orgunits.select(
        F.col("unit_code").alias("source"), F.explode("owners").alias("target")
    )
    descendants = shortest_paths(ownership).selectExpr(
        "target AS unit_code", "source AS offered_by"
    )
    closure = descendants.unionByName(
        units.withColumn("offered_by", F.col("unit_code"))
    ).distinct()
    programs = records.programs.select("program_id", "offered_by")
    unit_counts = (
        closure.join(programs, "offered_by", "left")
        .groupBy("unit_code")
        .agg(
            F.count_distinct("offered_by").alias("n_units"),
            F.count("program_id").alias("n_programs"),
        )
    )
    unit_students = (
        records.program_enrolments.join(programs, "program_id")
        .select("offered_by", "student_id")
        .distinct()
    )
    rollup_students = unit_students.join(
        records.student_types, "student_id", "left"
    ).join(closure, "offered_by")
    student_stats = cohort_share(
        rollup_students, ["unit_code"], "student_id", F.col("stype") == "intl"
    )
    student_counts = student_stats.selectExpr(
        "unit_code", "n_members AS n_students", "n_cohort AS n_intl"
    )
    return (
        units.join(unit_counts, "unit_code")
        .join(student_counts, "unit_code", "left")
        .fillna(0)
    )


def subject_lineage(records: Catalog) -> DataFrame:
    """Trace each subject back through the versions it replaces and count the courses across that lineage."""
    course_counts = records.courses.groupBy("subject_id").agg(
        F.count("*").alias("weight")
    )
    versions = records.subjects.join(course_counts, "subject_id", "left").fillna(
        0, ["weight"]
    )
    edges = versions.selectExpr("subject_id AS node", "replaces_id AS parent", "weight")
    return sum_path_weights(edges).toDF(
        "subject_id", "origin_id", "generation", "n_courses"
    )


def equivalence_classes(records: Catalog) -> DataFrame:
    """Find connected components of subjects linked by replacement or equivalence, and count the students in each."""
    subjects = records.subjects
    known_ids = subjects.select(F.col("subject_id").alias("replaces_id"))
    replacements = subjects.join(known_ids, "replaces_id", "left_semi").select(
        "subject_id", "replaces_id"
    )
    # Link each subject to the minimum ID in its group, so the group is connected with only one edge per member.
    representatives = aggregate_for_skew_join(
        subjects, ["equivalent_group"], F.min("subject_id").alias("leader")
    )
    equivalences = subjects.join(representatives, "equivalent_group").select(
        "subject_id", "leader"
    )
    components = connected_components(
        replacements.union(equivalences).toDF("source", "target")
    )
    classes = subjects.join(
        components.withColumnRenamed("node", "subject_id"), "subject_id", "left"
    ).select("subject_id", F.coalesce("component", "subject_id").alias("class_id"))
    enrolments = get_enrolment_entries(
        records, records.courses.join(classes, "subject_id"), "class_id"
    )
    members = classes.unionByName(
        enrolments.select("class_id", "student_id").distinct(), allowMissingColumns=True
    )
    agg_exprs = [
        F.count("subject_id").alias("class_size"),
        F.count("student_id").alias("n_students"),
    ]
    classes_with_counts = classes.join(
        aggregate_for_skew_join(members, ["class_id"], *agg_exprs), "class_id"
    )
    return classes_with_counts.select(
        "subject_id", "class_id", "class_size", "n_students"
    )


def prerequisite_closure(subjects: DataFrame) -> DataFrame:
    """Compute the transitive closure of prerequisites. A code that requires itself indicates a circular dependency."""
    edges = subjects.select(
        F.col("subject_code").alias("source"),
        F.explode(extract_prerequisite_codes()).alias("target"),
    )
    known_codes = (
        aggregate_for_skew_join(subjects, ["subject_code"])
        .toDF("required_code")
        .withColumn("known", F.lit(True))
    )
    closure = (
        shortest_paths(edges)
        .toDF("code", "required_code", "hops")
        .join(known_codes, "required_code", "left")
    )
    return closure.select(
        "code", "required_code", "hops", F.col("known").isNotNull().alias("known")
    )
