"""Test that persistent catalog views and functions work across Spark sessions."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.plans.quality import duckdb_sql as quality_sql
from tallyhouse.plans.quality.sql_checks import install_checks
from tallyhouse.plans.university import reports
from tallyhouse.plans.university.duckdb_sql import report_views
from tallyhouse.plans.university.publishing import STANDARD_REPORTS
from tallyhouse.plans.university.records import HELPER_VIEWS, open_records
from tallyhouse.plans.university.sql_views import install_reports
from tallyhouse.sources.database import Database, sql_literal
from tallyhouse.sources.store import TableStore
from tests.messy import TEXTS, write_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    data_dir,
    make_df,
    jobs_started,
    rows,
)

OTHER_EDITION = {
    "mixed": partial(reports.cohort_programs, stype="local", bounds=(10, 90)),
    "best": partial(reports.top_students, year=2010, term="S2", min_marks=1, k=3),
    "rates": partial(
        reports.pass_rates,
        code_prefix="INFX",
        years=(2011, 2011),
        terms=("S2",),
        pass_mark=65,
    ),
}


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="module")
def installed(spark, messy_dir, tmp_path_factory):
    """Install reports and checks for each dataset and return the database names keyed by data directory."""
    database_names = {data_dir("sf0.01"): "given_records", messy_dir: "messy_records"}
    for folder, name in database_names.items():
        database = Database(spark, name, str(tmp_path_factory.mktemp(name)))
        install_reports(database, folder, STANDARD_REPORTS | OTHER_EDITION)
        install_checks(database, views=["q1"])
    return database_names


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, f"records_{uuid4().hex}", str(tmp_path / "database"))


@pytest.mark.parametrize("view", STANDARD_REPORTS)
def test_report_view_is_readable_from_new_session(spark, installed, view):
    sql, _ = report_views()[view]
    for folder, name in installed.items():
        assert_matches_sql(spark.newSession().table(f"{name}.{view}"), sql, folder)


@pytest.mark.parametrize("view", OTHER_EDITION)
def test_view_uses_report_parameters(spark, installed, view):
    expected_df = OTHER_EDITION[view](open_records(spark, data_dir("sf0.01")))
    assert spark.table(f"given_records.{view}").dtypes == expected_df.dtypes
    assert (
        to_multiset(spark.table(f"given_records.{view}"))
        == to_multiset(expected_df)
        != to_multiset([])
    )


def test_persistent_helper_views_match_temp_view_schemas(spark, installed, messy_dir):
    records = open_records(spark, messy_dir)
    names = [
        name
        for name in HELPER_VIEWS
        if spark.catalog.tableExists(f"messy_records.{name}")
    ]
    assert len(names) > 10
    assert [spark.table(f"messy_records.{name}").dtypes for name in names] == [
        records[name].dtypes for name in names
    ]


def test_functions_persist_across_sessions_and_ignore_shadowing_temp_views(
    spark, installed, messy_dir
):
    session = spark.newSession()
    for name in ("semester_differences", "semester_entries", "courses"):
        session.range(0).createTempView(name)
    session.sql("USE messy_records")
    checks_df = session.sql("SELECT * FROM semester_checks()")
    assert assert_matches_sql(checks_df, quality_sql.SEMESTER_CHECKS, messy_dir) > 0
    calls = "messy_records.semester_students(-5), messy_records.semester_top_mark(-5), messy_records.standing(2, 0)"
    assert rows(session.sql(f"SELECT {calls}")) == [(0, None, "Probation")]


def test_install_starts_no_jobs_and_filters_are_pushed_down(spark, database, capsys):
    with jobs_started(spark) as jobs:
        install_reports(database, data_dir("sf0.001"), {"q1": STANDARD_REPORTS["q1"]})
    spark.table(f"{database.name}.q1").explain("formatted")
    assert jobs == [] and "EqualTo(subject_code,INFX9310)" in capsys.readouterr().out


def test_checks_reflect_new_data_and_report_missing_views_and_results(
    spark, database, messy_dir, tmp_path
):
    def write_batch(name: str, *records: tuple) -> None:
        pq.write_table(
            make_arrow_table("x int, y string", records),
            tmp_path / "live" / f"{name}.parquet",
        )

    def collect_check_results() -> list[tuple]:
        return sorted(rows(spark.newSession().table(f"{database.name}.check_all")))

    (tmp_path / "live").mkdir()
    write_batch("first", (1, None), (1, None))
    expected_df = make_df("a bigint, b string", [(1, None), (2, "b")])
    install_reports(database, messy_dir, {})
    database.add_table("live", str(tmp_path / "live"), "x int, y string")
    published = TableStore(spark, str(tmp_path / "store")).publish(
        {"live": expected_df}
    )
    install_checks(database, published, ["live", "lost", "units"])
    assert collect_check_results() == [
        ("live", 1, 0, 1, "missing result tuples"),
        ("lost", None, None, None, "No lost view; did it load correctly?"),
        ("units", None, None, None, "units: No expected results!"),
    ]
    write_batch("second", (2, "b"))
    assert collect_check_results()[0] == ("live", 2, 0, 0, "correct")
    write_batch("third", (None, None))
    assert collect_check_results()[0] == ("live", 3, 1, 0, "too many result tuples")


def test_add_table_updates_location_without_data_loss_and_rejects_managed_tables(
    spark, database, tmp_path
):
    for number in (1, 2):
        make_df("x int", [(number,)]).write.parquet(str(tmp_path / f"it's {number}"))
        database.add_table("numbers", str(tmp_path / f"it's {number}"), "x int")
        assert rows(spark.table(f"{database.name}.numbers")) == [(number,)]
    assert rows(spark.read.parquet(str(tmp_path / "it's 1"))) == [(1,)]
    make_df("x int", [(3,)]).write.saveAsTable(f"{database.name}.owned")
    with pytest.raises(ValueError, match="isn't an external table"):
        database.add_table("owned", str(tmp_path / "it's 1"), "x int")
    assert rows(spark.table(f"{database.name}.owned")) == [(3,)]


def test_prevents_sql_injection_in_literals_and_identifiers(spark, database):
    # The injection payloads are synthetic test data.
    payloads = [*TEXTS[1:], "${system:java.version}", "'; SELECT 1; --", "\\u0041"]
    assert rows(spark.sql(f"SELECT {sql_literal(payloads)}")) == [tuple(payloads)]
    with pytest.raises(ValueError, match="isn't a name"):
        database.add_view("v AS SELECT 1 --", "SELECT 2")
    with pytest.raises(ValueError, match="no counterpart"):
        install_reports(database, "nowhere", {"own": lambda records: records.people})


def test_printed_ddl_recreates_database(spark, messy_dir, tmp_path: Path, capsys):
    main(
        [
            "install",
            messy_dir,
            "scripted_once",
            "--location",
            str(tmp_path / "scripted_once"),
        ]
    )
    session = spark.newSession()
    for statement in (
        capsys.readouterr()
        .out.replace("scripted_once", "scripted_again")
        .split(";")[:-1]
    ):
        session.sql(statement)
    assert (
        assert_matches_sql(
            spark.table("scripted_again.q9"), report_views()["q9"][0], messy_dir
        )
        > 0
    )
