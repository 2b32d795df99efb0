"""Audit and reconciliation queries over a directory of Parquet tables. Any output is written to scratch directories."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.quality import audits, cross_checks, group_audit
from tallyhouse.plans.quality.consistency import publish_consistent
from tallyhouse.plans.quality.sql_checks import install_checks
from tallyhouse.plans.university.publishing import STANDARD_REPORTS
from tallyhouse.plans.university.records import open_records
from tallyhouse.plans.university.sql_views import install_reports
from tallyhouse.sources.database import Database
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.store import TableStore


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values in required columns."""
    return audits.missing_values(open_records(spark, data_dir))


def key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate and incomplete keys."""
    return audits.check_keys(
        open_records(spark, data_dir), create_scratch_folder(spark, "audit")
    )


def foreign_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orphaned foreign keys."""
    return audits.check_foreign_keys(
        open_records(spark, data_dir), create_scratch_folder(spark, "audit")
    )


def rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of range, allowed-value and pattern rules."""
    return audits.rule_breaches(open_records(spark, data_dir))


def ambiguous_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit variations that do not have exactly one equivalent."""
    return audits.ambiguous_variations(open_records(spark, data_dir))


def inconsistent_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external subjects for which different students were given different credit."""
    return audits.inconsistent_credit(open_records(spark, data_dir))


def overlong_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings that exceed their maximum length."""
    return audits.overlong_texts(open_records(spark, data_dir))


def version_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the enrolment feed's full history, latest results and earliest results as sets of rows."""
    return cross_checks.compare_versions(
        open_records(spark, data_dir).course_enrolments
    )


def amended_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff between the enrolment feed's latest and earliest results."""
    return cross_checks.diff_amended_results(
        open_records(spark, data_dir).course_enrolments
    )


def amended_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each mark and grade that changed since the enrolment's first version."""
    return cross_checks.diff_amended_values(
        open_records(spark, data_dir).course_enrolments
    )


def spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scalar metrics from the enrolment feed with their expected values."""
    return cross_checks.run_spot_checks(open_records(spark, data_dir).course_enrolments)


def amendment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each course by how its marks were amended."""
    return cross_checks.classify_amendments(
        open_records(spark, data_dir).course_enrolments
    )


def semester_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile students in courses with students in programs per semester, using a SQL table function."""
    cross_checks.register_semester_checks(open_records(spark, data_dir))
    return spark.sql("SELECT * FROM semester_checks()")


def semester_function_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each named SQL function's result with its expected value for every semester."""
    return cross_checks.check_semester_functions(open_records(spark, data_dir))


def further_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the rules on terms, unit owners, majors, variations, and student or staff status."""
    return audits.check_further_rules(
        open_records(spark, data_dir), create_scratch_folder(spark, "audit")
    )


def consistent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables that jointly satisfy all constraints, and return each row's load outcome."""
    return publish_consistent(
        spark, data_dir, create_scratch_folder(spark, "consistent")
    )


def group_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find academic groups and listed members that violate a value, key or foreign key constraint."""
    return group_audit.find_group_violations(open_records(spark, data_dir))


def installed_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install the reports as persistent views in a new database and validate them against a published snapshot."""
    records = open_records(spark, data_dir)
    store = TableStore(spark, create_scratch_folder(spark, "reports"))
    database = Database(
        spark, f"tallyhouse_{uuid4().hex}", create_scratch_folder(spark, "database")
    )
    install_reports(database, data_dir)
    install_checks(
        database,
        store.publish(
            {name: report(records) for name, report in STANDARD_REPORTS.items()}
        ),
    )
    return spark.table(f"{database.name}.check_all")
