"""Register the standard reports as SQL views and publish them as tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.profile import profile_tables
from tallyhouse.operators.reconcile import Check, compare_lines
from tallyhouse.plans.university import reports
from tallyhouse.plans.university.loads import restore_records
from tallyhouse.plans.university.records import HELPER_VIEWS, open_records
from tallyhouse.session import (
    QUERY_ERRORS,
    scaled_size_estimates,
    get_root_cause,
    run_concurrently,
)
from tallyhouse.sources.catalog import Catalog, create_literal_df, register_views
from tallyhouse.sources.dumps import read_dump
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import TableStore

Report = Callable[[Catalog], DataFrame]

# Maps each view name to its report function, with the standard parameters bound.
STANDARD_REPORTS: dict[str, Report] = {
    "q1": partial(
        reports.rooms_used,
        room_type="Laboratory",
        code="INFX9310",
        year=2013,
        term="S1",
    ),
    "q2": partial(reports.teachers_of, student_name="Oriel Quenthavy"),
    "q3": partial(reports.co_enrolled, codes=("INFX9310", "INFX9020")),
    "q4": reports.cohort_programs,
    "q5": reports.best_minimum,
    "q6": partial(
        reports.headcounts,
        year=2010,
        term="S1",
        stream="Chemistry",
        unit="Faculty of Engineering",
        program_code="3978",
    ),
    "q7": reports.role_holders,
    "q8": reports.popular_subjects,
    "q9": reports.peak_years,
    "q10": partial(reports.top_students, year=2011, term="S1"),
    "q11": partial(reports.intake_standing, year=2011, term="S1", intake="313"),
    "q12": partial(reports.pass_rates, code_prefix="INFX90", years=(2003, 2012)),
}


def register_report_views(
    records: Catalog, report_defs: Mapping[str, Report] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Register the helper views and one SQL view per report built on top of them.

    Views are evaluated lazily, but input file listings are fixed at registration. Re-register if the files change.
    """
    catalog = records.extended(
        register_views({name: records[name] for name in HELPER_VIEWS})
    )
    return register_views(
        {name: report(catalog) for name, report in report_defs.items()}
    )


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    report_defs: Mapping[str, Report] = STANDARD_REPORTS,
) -> DataFrame:
    """Register the report views and publish each as a table; return the size of each written table.

    The reports run concurrently and replace any previously published versions in a single commit.
    """
    published = TableStore(spark, output_dir).publish(
        register_report_views(open_records(spark, data_dir), report_defs)
    )
    return profile_tables(
        {name: published.read(name) for name in report_defs}
    ).withColumnRenamed("table_name", "report")


def check_restored_reports(
    spark: SparkSession,
    dump_dir: str,
    expected_dir: str,
    output_dir: str,
    report_defs: Mapping[str, Report] = STANDARD_REPORTS,
) -> DataFrame:
    """Restore all dumps, run the reports on them, and compare each with the dump ``<expected_dir>/<report>``.

    Publishes the restored tables, ``report_verdicts`` and ``report_lines``. Returns ``report_lines``, which holds each
    distinct row from either side with its actual and expected counts. A report that raises a query error or
    ``ValueError`` is marked ``failed`` without stopping the others.
    """
    records = restore_records(spark, dump_dir, output_dir)
    store = TableStore(spark, output_dir)

    def check_report(name: str) -> DataFrame:
        try:
            actual = report_defs[name](records)
            comparison, error = (
                compare_lines(
                    actual, read_dump(spark, f"{expected_dir}/{name}", actual.schema)
                ),
                None,
            )
        except (*QUERY_ERRORS, ValueError) as exc:
            schema = "line string, n_actual bigint, n_expected bigint, result string"
            comparison, error = create_literal_df(
                spark, [(None, 0, 0, "failed")], schema
            ), get_root_cause(exc)
        return comparison.select(
            F.lit(name).alias("report"), "*", F.lit(error).cast("string").alias("error")
        )

    with scaled_size_estimates(spark), scratch_scope():
        results = union_all(
            run_concurrently(
                spark, [partial(check_report, name) for name in report_defs]
            )
        )
        summary = results.select("report", "result", "error").distinct()
        return store.publish(
            {"report_lines": results.drop("error"), "report_verdicts": summary}
        ).read("report_lines")


def build_report_checks(
    report_defs: Mapping[str, Report] = STANDARD_REPORTS,
) -> list[Check]:
    """Build ``reconcile_all`` checks that compare each report view with its ``<view>_expected`` table."""
    return [Check(name, f"{name}_expected") for name in report_defs]
