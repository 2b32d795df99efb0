"""Recommend the subjects that a continuing student is likely to take next.

Label propagation over the full enrolment history clusters students and subjects into *fields* of study: a student is
assigned the field with the highest weighted vote from their subjects, and a subject the most common field among its
students. Each field then ranks next semester's subjects by its students' recency-weighted enrolments. An iteration
processes one row per student-subject pair, whereas subject co-occurrence would be quadratic in subjects per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.university.records import get_enrolment_entries
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.scratch import RollingTable, materialize

# An enrolment's weight is multiplied by this factor for each elapsed year.
_YEARLY_DECAY = 0.5

# Decimal sums don't depend on aggregation order, so tied scores stay tied.
_DECIMAL_TYPE = "decimal(18,15)"


def suggest_subjects(
    records: Catalog, current: tuple[int, str], upcoming: tuple[int, str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` subjects in the ``upcoming`` year and term for each student enrolled in the ``current`` one.

    Subjects the student has already taken are excluded, and enrolments after the current year are ignored. If a
    student's field has too few candidates, the list falls back to the most popular subjects overall.
    """
    year, term = current
    courses = records.course_terms
    enrolments = get_enrolment_entries(
        records, courses.where(F.col("year") <= year), "subject_id", "year", "term"
    )
    history = materialize(
        enrolments.groupBy("student_id", "subject_id").agg(
            F.pow(F.lit(_YEARLY_DECAY), year - F.max("year"))
            .cast(_DECIMAL_TYPE)
            .alias("weight"),
            F.bool_or((F.col("year") == year) & (F.col("term") == term)).alias(
                "is_current"
            ),
        )
    )
    upcoming_courses = courses.where(
        (F.col("year") == upcoming[0]) & (F.col("term") == upcoming[1])
    )
    candidates = upcoming_courses.select("subject_id").distinct()
    student_fields = infer_fields_of_study(history)
    taken = materialize(
        join_lookup(history, candidates, "subject_id", "left_semi").join(
            student_fields, "student_id"
        )
    )
    taken_counts = taken.groupBy("student_id").agg(F.count("*").alias("n_taken"))
    current_students = student_fields.join(
        history.where("is_current"), "student_id", "left_semi"
    )
    students = materialize(
        current_students.join(taken_counts, "student_id", "left").fillna(0, "n_taken")
    )

    in_field = materialize(_top_untaken_subjects(students, taken, taken, k))
    complete_lists = in_field.groupBy("student_id").count().where(F.col("count") >= k)
    needs_fallback = students.join(complete_lists, "student_id", "left_anti")
    overall = taken.unionByName(
        candidates.withColumn("weight", F.lit(0)), allowMissingColumns=True
    )
    popular = _top_untaken_subjects(
        needs_fallback.withColumn("field", F.lit(0)),
        overall.withColumn("field", F.lit(0)),
        taken,
        k,
    )

    suggestions = in_field.withColumn("filler", F.lit(False)).unionByName(
        popular.withColumn("filler", F.lit(True))
    )
    ranked = suggestions.groupBy("student_id", "subject_id").agg(
        F.min(F.struct("filler", "slot")).alias("rank")
    )
    position = F.row_number().over(Window.partitionBy("student_id").orderBy("rank"))
    return ranked.select("student_id", position.alias("position"), "subject_id").where(
        F.col("position") <= k
    )


def infer_fields_of_study(history: DataFrame, n_iterations: int = 5) -> DataFrame:
    """Infer each student's ``field`` by label propagation over distinct ``student_id`` and ``subject_id`` pairs.

    Each subject starts as its own field, with its vote weighted by inverse frequency. After that, its weight is the
    fraction of its students that are in its field, so a subject that everyone takes doesn't merge unrelated fields.
    """
    inverse_frequency = (1 / F.count("*")).cast(_DECIMAL_TYPE).alias("say")
    subjects = history.groupBy("subject_id").agg(
        F.col("subject_id").alias("field"), inverse_frequency
    )
    checkpoint = RollingTable()
    top_field = F.max_by("field", F.struct("n", F.bitwise_not("field"))).alias("field")
    for _ in range(n_iterations):
        votes = (
            join_lookup(history, subjects, "subject_id")
            .groupBy("student_id", "field")
            .agg(F.sum("say").alias("n"))
        )
        students = checkpoint.advance(votes.groupBy("student_id").agg(top_field))
        field_counts = (
            history.join(students, "student_id")
            .groupBy("subject_id", "field")
            .agg(F.count("*").alias("n"))
        )
        subjects = field_counts.groupBy("subject_id").agg(
            top_field, (F.max("n") / F.sum("n")).cast(_DECIMAL_TYPE).alias("say")
        )
    return students


def _top_untaken_subjects(
    students: DataFrame, enrolments: DataFrame, taken: DataFrame, k: int
) -> DataFrame:
    """Return each student's top ``k`` or more untaken subjects, ranked within their field by weighted ``enrolments``.

    The per-field rankings share one global row number, ``slot``. A student has taken at most ``n_taken`` subjects in
    a ranking, so fetching the first ``k + n_taken`` gives an exact top ``k``.
    """
    weights = enrolments.groupBy("field", "subject_id").agg(
        F.sum("weight").alias("weight")
    )
    rankings = with_row_number(
        weights, ["field", F.desc("weight"), "subject_id"], "slot"
    )
    slot_ranges = rankings.groupBy("field").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    max_slot = F.least(F.col("first") + F.col("n_taken") + (k - 1), F.col("last"))
    slots = F.explode(F.sequence("first", max_slot)).alias("slot")
    student_slots = join_skewed(
        students, slot_ranges, ["field"], row_id="student_id"
    ).select("student_id", slots)
    candidates = join_skewed(
        student_slots,
        rankings.select("slot", "subject_id"),
        ["slot"],
        row_id="student_id",
    )
    return candidates.join(taken, ["student_id", "subject_id"], "left_anti")
