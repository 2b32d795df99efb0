"""Entry points for the university jobs. Each reads a Parquet table directory; any writes go to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.university import enrolment, hierarchies, progress
from tallyhouse.plans.university.groups import expand_groups
from tallyhouse.plans.university.publishing import STANDARD_REPORTS, run_reports
from tallyhouse.plans.university.records import open_records
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore


def rooms_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laboratories used by a subject in a semester."""
    return STANDARD_REPORTS["q1"](open_records(spark, data_dir))


def teachers_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff who taught a named student."""
    return STANDARD_REPORTS["q2"](open_records(spark, data_dir))


def co_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the international students who took two given subjects in the same semester."""
    return STANDARD_REPORTS["q3"](open_records(spark, data_dir))


def cohort_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programs with 30 to 70 percent international students."""
    return STANDARD_REPORTS["q4"](open_records(spark, data_dir))


def best_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large courses with the highest minimum mark."""
    return STANDARD_REPORTS["q5"](open_records(spark, data_dir))


def headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a semester's student counts for a major, a faculty and a program."""
    return STANDARD_REPORTS["q6"](open_records(spark, data_dir))


def role_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deans who have taught a course."""
    return STANDARD_REPORTS["q7"](open_records(spark, data_dir))


def popular_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects with at least 20 offerings of at least 20 students each."""
    return STANDARD_REPORTS["q8"](open_records(spark, data_dir))


def peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years with the most international students for each unit."""
    return STANDARD_REPORTS["q9"](open_records(spark, data_dir))


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a semester's top ten students by mean mark, including ties."""
    return STANDARD_REPORTS["q10"](open_records(spark, data_dir))


def intake_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the academic standing of the students in one intake after a semester."""
    return STANDARD_REPORTS["q11"](open_records(spark, data_dir))


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly pass rates for regularly offered subject codes with a given prefix."""
    return STANDARD_REPORTS["q12"](open_records(spark, data_dir))


def report_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve reports as views and tables, and return the table sizes."""
    return run_reports(spark, data_dir, create_scratch_folder(spark, "reports"))


def honours_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten mean marks per semester."""
    return progress.honours_lists(open_records(spark, data_dir))


def standing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's academic standing by semester."""
    return progress.standing_history(open_records(spark, data_dir))


def weighted_average_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted average marks for each program enrolment."""
    return progress.weighted_average_marks(open_records(spark, data_dir))


def pass_rates_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates per subject code and year, pivoted by term."""
    return progress.pass_rates_by_term(open_records(spark, data_dir))


def prerequisite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolments that met the prerequisites for each subject."""
    return progress.prerequisite_coverage(open_records(spark, data_dir))


def degree_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's earned and granted credit with their program requirements."""
    return progress.degree_progress(open_records(spark, data_dir))


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON transcript of results per student."""
    return progress.publish_transcripts(
        open_records(spark, data_dir), create_scratch_folder(spark, "transcripts")
    )


def lapsed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who left a program between consecutive years."""
    return enrolment.lapsed_students(open_records(spark, data_dir))


def courses_without_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students who took courses for credit without a program enrolment."""
    return enrolment.courses_without_program(open_records(spark, data_dir))


def program_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count local and international students per program and year."""
    return enrolment.program_mix_by_year(open_records(spark, data_dir))


def subject_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-enrolled students for each pair of subjects."""
    return enrolment.subject_combinations(open_records(spark, data_dir))


def teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the courses and students taught by each staff member."""
    return enrolment.teaching_load(open_records(spark, data_dir))


def estimated_unit_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the student count per teaching unit from persisted sketches."""
    return enrolment.estimate_unit_headcounts(
        open_records(spark, data_dir), create_scratch_folder(spark, "sketches")
    )


def estimated_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the student overlap between each pair of years."""
    return enrolment.estimate_retention(open_records(spark, data_dir))


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's position in the supervisor hierarchy."""
    return hierarchies.supervisor_chains(open_records(spark, data_dir).people)


def unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up program and student counts for each unit and its descendants."""
    return hierarchies.unit_rollup(open_records(spark, data_dir))


def subject_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's original version and the courses offered since."""
    return hierarchies.subject_lineage(open_records(spark, data_dir))


def equivalence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects into equivalence classes."""
    return hierarchies.equivalence_classes(open_records(spark, data_dir))


def prerequisite_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and transitive prerequisites of each subject code."""
    return hierarchies.prerequisite_closure(open_records(spark, data_dir).subjects)


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of all subject, major, program and student groups, along with any invalid groups."""
    return expand_groups(open_records(spark, data_dir)).listing()
