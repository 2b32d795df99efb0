"""Micro-batch steps for the enrolment feed, and readers for their result tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import rounded_ratio
from tallyhouse.operators.aggregates import total
from tallyhouse.operators.lookups import join_lookup_by_row_count, filter_to_value_range
from tallyhouse.plans.university.loads import ENROLMENTS, with_outcome
from tallyhouse.plans.university.records import (
    ENROLMENT_KEY,
    MARK_RANGE,
    PASS_MARK,
    null_if_out_of_range,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import Catalog
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.streaming.amendments import STUDENTS_PER_BLOCK, compute_mark_deltas
from tallyhouse.streaming.counters import add_counts, upsert_versioned
from tallyhouse.streaming.runner import StatefulStep

COURSE_FIGURES = KeyedTable("course_figures", ("course_id",), ("as_of",))
MONTHLY_OUTCOMES = KeyedTable("monthly_outcomes", ("month", "outcome"), ("as_of",))


def upsert_enrolments(change: Transaction, entries: DataFrame) -> None:
    """Upsert the latest version of each enrolment. Late-arriving older versions have no effect."""
    ENROLMENTS.upsert(change, entries)


def read_enrolments(snapshot: Snapshot) -> DataFrame:
    """Read the enrolments written by ``upsert_enrolments``."""
    return ENROLMENTS.read(snapshot).select(
        *ENROLMENT_KEY, "entry_id", "mark", "grade", "stueval", "recorded_at"
    )


def update_course_figures(
    records: Catalog, students_per_block: int = STUDENTS_PER_BLOCK
) -> StatefulStep:
    """Build a stateful step that maintains each course's student count, minimum mark and pass rate.

    A course's state is a histogram of marks, and an amendment decrements the old mark's count and increments the new
    one's. This makes even the minimum retractable, and a batch reads only the affected blocks and courses.
    Each sum packs two 32-bit mark counts, which keeps the aggregate narrow enough for whole-stage code generation.
    """
    even_marks = range(MARK_RANGE[0] // 2 * 2, MARK_RANGE[1] + 1, 2)

    def aggregate(entries: DataFrame) -> DataFrame:
        def count_students(condition: Column) -> Column:
            return total(F.when(condition, F.col("n")))

        def get_min_mark_in_pair(even_mark: int) -> Column:
            packed_counts = F.sum(
                F.when(F.col("even") == even_mark, F.col("shifted")).otherwise(0)
            )
            return F.when(packed_counts.bitwiseAND(2**32 - 1) > 0, even_mark).when(
                packed_counts > 0, even_mark + 1
            )

        deltas = compute_mark_deltas(
            entries.withColumn("mark", null_if_out_of_range("mark", MARK_RANGE)),
            students_per_block,
        )
        # Shuffle the raw deltas: partial aggregation would produce much wider rows and barely reduce the row count.
        deltas = deltas.repartition("course_id")
        packed_deltas = deltas.selectExpr(
            "*", "mark & -2 AS even", "shiftleft(n, 32 * (mark & 1)) AS shifted"
        )
        return packed_deltas.groupBy("course_id").agg(
            F.sum("n").alias("n_students"),
            count_students(F.col("mark").isNotNull()).alias("attempts"),
            count_students(F.col("mark") >= PASS_MARK).alias("passes"),
            F.coalesce(*map(get_min_mark_in_pair, even_marks)).alias("min_mark"),
        )

    def commit(change: Transaction, metrics: DataFrame) -> None:
        enriched = metrics.join(
            records.course_subjects.select("course_id", "code"), "course_id", "left"
        )
        upsert_versioned(
            change,
            COURSE_FIGURES,
            enriched.withColumn("pass_rate", rounded_ratio("passes", "attempts", 4, 2)),
        )

    return StatefulStep(aggregate, commit)


def read_course_figures(snapshot: Snapshot) -> DataFrame:
    """Read the course metrics written by ``update_course_figures``."""
    metrics = COURSE_FIGURES.read(snapshot)
    return metrics.select(
        "course_id", "code", "n_students", "attempts", "passes", "min_mark", "pass_rate"
    )


def screen_entries(records: Catalog, change: Transaction, entries: DataFrame) -> None:
    """Deduplicate and validate entries, route them to ``accepted`` or ``quarantine``, and count outcomes per month."""
    new_entries = entries.distinct()
    if "accepted" in change:
        seen_ids = (
            change.read("accepted")
            .select("entry_id")
            .union(change.read("quarantine").select("entry_id"))
        )
        new_entries = join_lookup_by_row_count(
            new_entries,
            filter_to_value_range(seen_ids, entries, "entry_id"),
            "entry_id",
            "left_anti",
            n_salts=1,
        )
    validated = materialize(with_outcome(new_entries, records))
    is_accepted = F.col("outcome") == "accepted"
    month = F.trunc(F.col("recorded_at").cast("date"), "month").alias("month")
    counts = validated.groupBy(month, "outcome").agg(F.count("*").alias("n_entries"))
    writes = [
        partial(
            change.append, "accepted", validated.where(is_accepted).drop("outcome")
        ),
        partial(change.append, "quarantine", validated.where(~is_accepted)),
        partial(add_counts, change, MONTHLY_OUTCOMES, counts),
    ]
    run_concurrently(entries.sparkSession, writes)
    change.compact("accepted")
    change.compact("quarantine")


def read_outcome_counts(snapshot: Snapshot) -> DataFrame:
    """Read the monthly outcome counts written by ``screen_entries``."""
    return MONTHLY_OUTCOMES.read(snapshot).drop("as_of")
