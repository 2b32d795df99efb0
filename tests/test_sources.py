"""Tests that file formats round-trip losslessly and reject malformed input. The malformed files are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.json_files import read_json, write_json
from tallyhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tests.support import to_multiset, make_df, rows

TEXT_FRAGMENTS = [
    "",
    " ",
    '"',
    ",",
    "\\",
    "\t",
    "\n",
    "\r",
    "N",
    "n",
    "#",
    "\x00",
    "😀",
]
EDGE_CASE_STRINGS = [
    None,
    "x" * 70_000,
    *sorted({"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)}),
]


@pytest.mark.parametrize(
    ("write", "read"),
    [
        (write_csv, read_csv),
        (write_csv, partial(read_csv, split=False)),
        (write_json, read_json),
    ],
)
def test_round_trip_preserves_all_values(spark, tmp_path, write, read):
    schema = "first string, n bigint, x double, flag boolean, day date, last string"
    typed_values = [
        (2**63 - 1, 0.1 + 0.2, True, date(1500, 3, 1)),
        (-1, 5e-324, False, date(2020, 2, 29)),
        (None,) * 4,
    ]
    records = [
        (text, *typed_values[index % 3], text)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ] + [(None,) * 6]
    write(make_df(schema, records), str(tmp_path / "out"))
    assert to_multiset(read(spark, str(tmp_path / "out"), schema)) == to_multiset(
        records
    )


@pytest.mark.parametrize("split", [False, True])
def test_csv_schema_is_inferred_from_all_records(spark, tmp_path, split):
    lines = ["whole,wide,late_float,late_text,day,flag,suffix,blank"]
    lines += ["1,1,1,1,2015-03-04,true,3d,"] * 2000 + [
        f'-2,{10**30},1e3,x,2015-03-05,false,4f,""'
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    types = [dtype for _, dtype in read_csv(spark, str(tmp_path), split=split).dtypes]
    assert types == [
        "bigint",
        "decimal(38,0)",
        "double",
        "string",
        "string",
        "string",
        "string",
        "string",
    ]


@pytest.mark.parametrize("text", ["b,a\n1,2\n", "a,b\n1,two\n", "a,b\n1\n"])
def test_read_csv_rejects_mismatched_header_or_malformed_record(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "a int, b int", split=False).collect()
    with pytest.raises(Exception, match="CSV header|CSV record|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_scratch_tables_are_written_under_shared_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_must_be_configured_on_cluster():
    def make_stub_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(make_stub_session({"spark.checkpoint.dir": "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError):
        get_scratch_root(make_stub_session({}))


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outside = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        inside = Path(create_scratch_folder(spark, "inside").removeprefix("file:"))
        assert inside.exists()
    assert outside.exists() and not inside.exists()


@pytest.mark.parametrize("split", [False, True])
def test_read_csv_preserves_embedded_newlines_in_crlf_files(spark, tmp_path, split):
    (tmp_path / "a.csv").write_bytes(
        b'n,s\r\n1,"x\r\ny"\r\n2,"x\ny\r"\r\n3,bare\r\n4,\r\n5,""\r\n6,"\r\n"'
    )
    (tmp_path / "b.csv").write_bytes(b'n,s\n7,"x\r\ny"\n8,bare\n')
    expected = ["x\r\ny", "x\ny\r", "bare", None, "", "\r\n", "x\r\ny", "bare"]
    with_crlf, with_lf = (
        read_csv(spark, f"{tmp_path}/{name}.csv", "n int, s string", split)
        for name in "ab"
    )
    assert to_multiset(with_crlf.union(with_lf)) == to_multiset(enumerate(expected, 1))
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), "n int, s string", split=False).collect()
