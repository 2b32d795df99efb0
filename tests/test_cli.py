"""Test that CLI commands dispatch to their jobs."""

from __future__ import annotations

import shutil

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.quality import duckdb_sql as quality_sql
from tallyhouse.plans.university import duckdb_sql as university_sql
from tallyhouse.sources.store import TableStore
from tests.support import assert_matches_sql, data_dir


def test_lists_queries_and_writes_query_output(spark, tmp_path, capsys):
    main(["queries"])
    assert "university.program_sizes" in capsys.readouterr().out
    main(
        [
            "query",
            "university.program_sizes",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        university_sql.PROGRAM_SIZES,
        data_dir("sf0.001"),
    )


def test_audit_publishes_results(spark, tmp_path, capsys):
    main(["audit", data_dir("sf0.001"), str(tmp_path)])
    summary_df = TableStore(spark, str(tmp_path)).read("key_summary")
    assert_matches_sql(summary_df, quality_sql.KEY_SUMMARY, data_dir("sf0.001"))
    main(["show", str(tmp_path), "missing_keys"])
    assert f"{tmp_path}/missing_keys/" in capsys.readouterr().out


def test_stream_ingests_landing_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copyfile(
        f"{data_dir('sf0.001')}/course_enrolments.parquet",
        tmp_path / "landing" / "first.parquet",
    )
    main(["stream", "enrolments", str(tmp_path / "landing"), str(tmp_path / "store")])
    assert TableStore(spark, str(tmp_path / "store")).read("enrolments").count() > 0


@pytest.mark.parametrize(
    "arguments",
    [["query", "nothing", "data"], ["stream", "screening", "in", "out"], ["nothing"]],
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_reads_imported_collections_by_id(tmp_path, capsys):
    store_path = str(tmp_path)
    with pytest.raises(SystemExit, match="no store of collections"):
        main(["get", store_path, "1"])
    main(["import-pages", data_dir("sf0.001"), store_path])
    read_commands = {
        "/collections/1": ["list-collections", store_path, "--order=+id"],
        "entry_no": ["get", store_path, "1"],
        "country": ["rank", store_path, "1", "2015", "--top=-2"],
        "value": ["value", store_path, "1", "2015", "Nowhere"],
    }
    for expected, command in read_commands.items():
        capsys.readouterr()
        main(command)
        assert expected in capsys.readouterr().out
