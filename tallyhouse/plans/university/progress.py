"""Student progress over time: honours, standing, averages, prerequisites, credit and transcripts.

Marks are pre-aggregated by student and semester, so each student's window partition has at most one row per semester.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import pivot_max
from tallyhouse.operators.joins import aggregate_for_skew_join
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.nesting import nest_json, with_parsed_json_array
from tallyhouse.operators.ranking import top_k_with_ties
from tallyhouse.plans.university.hierarchies import extract_prerequisite_codes
from tallyhouse.plans.university.records import (
    ENROLMENT_KEY,
    PASS_MARK,
    academic_standing,
    get_latest_results,
    compute_mean_marks,
    compute_pass_stats,
    join_courses,
)
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

# The terms of a year, in calendar order.
TERMS = ("X1", "S1", "X2", "S2")

TRANSCRIPT_FIELDS = "starts date, code string, mark int, grade string"


def honours_lists(records: Catalog, min_marks: int = 3, k: int = 10) -> DataFrame:
    """Return the top ``k`` students per semester by rounded mean mark, including ties."""
    marks = join_courses(records.marks, records.course_terms, "semester_id")
    return top_k_with_ties(
        compute_mean_marks(marks, ["semester_id", "student_id"], min_marks),
        "avg_mark",
        k,
        ["semester_id"],
    )


def standing_history(records: Catalog) -> DataFrame:
    """Return each student's current and previous academic standing for every semester in which they have a mark."""
    marks = join_courses(records.marks, records.course_terms, "semester_id", "starts")
    pass_stats = compute_pass_stats(marks, ["student_id", "semester_id", "starts"])
    student_window = Window.partitionBy("student_id").orderBy("starts", "semester_id")
    return (
        pass_stats.withColumn(
            "standing", academic_standing(F.col("attempts"), F.col("passes"))
        )
        .withColumn("previous_standing", F.lag("standing").over(student_window))
        .drop("starts", "rate")
    )


def weighted_average_marks(records: Catalog) -> DataFrame:
    """Compute the semester and cumulative credit-weighted average mark (WAM) for each program enrolment.

    Enrolled semesters are unioned with the marks as null-weight rows, so they get running totals even if the
    student has no mark in that semester.
    """
    group_keys = ["student_id", "semester_id", "starts"]
    credit_offerings = records.offerings.where(F.col("uoc") > 0)
    marks_with_credit = join_courses(
        records.marks.dropna(subset=["mark"]),
        credit_offerings,
        "semester_id",
        "starts",
        "uoc",
    )
    weighted_marks = marks_with_credit.select(
        *group_keys,
        (F.col("mark") * F.col("uoc").cast("bigint")).alias("points"),
        "uoc",
    )
    semester_totals = (
        weighted_marks.unionByName(
            records.program_terms.select(*group_keys), allowMissingColumns=True
        )
        .groupBy(*group_keys)
        .agg(F.sum("points").alias("points"), F.sum("uoc").alias("uoc"))
    )
    cumulative_window = Window.partitionBy("student_id").orderBy("starts")
    averages = semester_totals.select(
        "student_id",
        "semester_id",
        (F.col("points") / F.col("uoc")).alias("wam"),
        (
            F.sum("points").over(cumulative_window)
            / F.sum("uoc").over(cumulative_window)
        ).alias("wam_to_date"),
        F.sum("uoc").over(cumulative_window).alias("uoc_to_date"),
    )
    enrolments = records.program_enrolments.join(
        averages, ["student_id", "semester_id"], "left"
    )
    return enrolments.select(
        "enrolment_id", "wam", "wam_to_date", "uoc_to_date"
    ).fillna(0, ["uoc_to_date"])


def pass_rates_by_term(records: Catalog, terms: Sequence[str] = TERMS) -> DataFrame:
    """Compute total attempts, total passes and each term's highest course pass rate, by subject code and year."""
    course_stats = compute_pass_stats(records.marks, ["course_id"]).join(
        records.offerings.dropna(subset=["year"]), "course_id"
    )
    totals = [F.sum(name).alias(name) for name in ("attempts", "passes")]
    return pivot_max(
        course_stats,
        ["code", "year"],
        "term",
        {term: f"{term.lower()}_rate" for term in terms},
        "rate",
        *totals,
    )


def prerequisite_coverage(records: Catalog, pass_mark: int = PASS_MARK) -> DataFrame:
    """Count enrolments per subject, and those where the student passed every prerequisite in an earlier semester."""
    enrolments = materialize(
        join_courses(records.marks, records.offerings, "subject_id", "code", "starts")
    )
    subjects = records.subjects.select(
        "subject_id", extract_prerequisite_codes().alias("codes")
    )
    subjects = subjects.withColumn("n_required", F.size("codes"))
    prerequisites = subjects.select(
        "subject_id", "n_required", F.explode("codes").alias("code")
    )
    required_codes = prerequisites.select("code").distinct()
    passes = join_lookup(
        enrolments.where(F.col("mark") >= pass_mark),
        required_codes,
        "code",
        "left_semi",
    )
    coverage = (
        join_lookup(enrolments.drop("code"), prerequisites, "subject_id")
        .join(
            aggregate_for_skew_join(
                passes, ["student_id", "code"], F.min("starts").alias("passed")
            ),
            ["student_id", "code"],
        )
        .where(F.col("passed") < F.col("starts"))
        .groupBy(*ENROLMENT_KEY, "subject_id", "n_required")
        .agg((F.count("*") == F.col("n_required")).alias("is_covered"))
    )
    counts = (
        enrolments.select("subject_id", "starts")
        .unionByName(
            coverage.select("subject_id", "is_covered"), allowMissingColumns=True
        )
        .groupBy("subject_id")
        .agg(
            F.count("starts").alias("n_enrolments"),
            F.count_if("is_covered").alias("n_covered"),
        )
    )
    n_covered = F.when(F.col("n_required") == 0, F.col("n_enrolments")).otherwise(
        F.col("n_covered")
    )
    return (
        subjects.drop("codes")
        .join(counts, "subject_id", "left")
        .withColumn("n_covered", n_covered)
        .fillna(0)
    )


def degree_progress(records: Catalog, pass_mark: int = PASS_MARK) -> DataFrame:
    """Compare earned credit with required credit for each student and program they have enrolled in.

    Passes are deduplicated by subject code. Advanced standing adds credit for codes the student hasn't passed, only
    in the program that granted it; exemptions and substitutions add no credit. ``complete`` is null if the program's
    required credit is missing or negative.
    """
    student_key = ["student_id"]
    membership_key = ["student_id", "program_id"]
    max_uoc = F.max("uoc").alias("uoc")
    passes = records.marks.where(F.col("mark") >= pass_mark)
    passes_with_credit = join_courses(
        passes, records.course_subjects.where(F.col("uoc") > 0), "code", "uoc"
    )
    passed_subjects = materialize(
        passes_with_credit.groupBy(*student_key, "code").agg(max_uoc)
    )
    granted_credit = (
        records.variations.where(F.col("vtype") == "advstanding")
        .select(*membership_key, F.col("subject_code").alias("code"))
        .distinct()
        .join(passed_subjects, [*student_key, "code"], "left_anti")
        .join(
            aggregate_for_skew_join(
                records.subject_versions.where(F.col("uoc") > 0), ["code"], max_uoc
            ),
            "code",
        )
        .groupBy(*membership_key)
        .agg(F.sum("uoc").alias("uoc_granted"))
    )
    return (
        records.program_enrolments.select(*membership_key)
        .distinct()
        .join(
            records.programs.selectExpr("program_id", "uoc AS uoc_required"),
            "program_id",
        )
        .join(
            passed_subjects.groupBy(*student_key).agg(F.sum("uoc").alias("uoc_passed")),
            student_key,
            "left",
        )
        .join(granted_credit, membership_key, "left")
        .fillna(0, ["uoc_passed", "uoc_granted"])
        .withColumn(
            "complete",
            F.expr(
                "CASE WHEN uoc_required >= 0 THEN uoc_passed + uoc_granted >= uoc_required END"
            ),
        )
    )


def publish_transcripts(records: Catalog, output_dir: str) -> DataFrame:
    """Publish each student's latest results as one JSON array in the ``transcripts`` table.

    Returns the stored rows with the control totals ``n_entries`` and ``mark_sum``, computed from the parsed JSON.
    A transcript has one object per course, regardless of the number of versions in the feed.
    """
    results = get_latest_results(records.course_enrolments, "mark", "grade")
    enriched_results = join_courses(results, records.offerings, "starts", "code")
    transcripts = nest_json(
        enriched_results,
        ["student_id"],
        ["starts", "code", "mark", "grade"],
        "transcript",
    )
    published = (
        TableStore(transcripts.sparkSession, output_dir)
        .publish({"transcripts": transcripts})
        .read("transcripts")
    )
    mark_sum = F.aggregate(
        "results.mark",
        F.lit(None).cast("bigint"),
        lambda acc, mark: F.coalesce(acc + mark, acc, mark),
    )
    return with_parsed_json_array(
        published, "transcript", TRANSCRIPT_FIELDS, "results"
    ).select(
        "student_id",
        "transcript",
        F.size("results").cast("bigint").alias("n_entries"),
        mark_sum.alias("mark_sum"),
    )
