"""Test parallel reads of a large CSV file against Python's csv module. The malformed files are synthetic."""

from __future__ import annotations

import csv
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.sources.csv_files import read_csv, read_csv_with_rejects
from tallyhouse.sources.csv_splits import read_records
from tallyhouse.sources.store import TableStore
from tests.support import to_multiset, rows

SCHEMA = "first string, n bigint, `the day` date, last string"
# Field contents that can be mistaken for a record or the header when a split starts inside a multiline field.
TEXT_FRAGMENTS = ['"', '""', ",", "\n", "\n\n", "\r\n", "\\", "é😀", "\uffff", " "]
TEXT_FRAGMENTS += ["\na,1,2020-01-01,b\n", "first,n,the day,last"]


@pytest.fixture
def small_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def write_export(path, n_records: int, line_ending: str) -> list[tuple]:
    rng = Random(n_records)

    def generate_text() -> str | None:
        return (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 5]))) or None
        )

    records = [
        (generate_text(), n, rng.choice([None, date(2020, 2, 29)]), generate_text())
        for n in range(n_records)
    ]
    records.insert(
        n_records // 2,
        ("one field\nover many splits\n" * 300, -1, None, "one line " * 600),
    )
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [("first", "n", "the day", "last"), *records]
        )
    return records


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read(spark, tmp_path, small_splits, ending):
    records = write_export(tmp_path / "a.csv", 1200, ending) + write_export(
        tmp_path / "b.csv", 50, ending
    )
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path), SCHEMA, split) for split in (True, False)
    )
    assert split_df.schema == unsplit_df.schema and to_multiset(
        split_df
    ) == to_multiset(unsplit_df) == to_multiset(records)


def test_split_read_distributes_single_file_across_partitions(
    spark, tmp_path, small_splits, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    n_records = len(write_export(tmp_path / "export.csv", 1200, "\n"))
    for split, expected_max_size in (
        (False, n_records),
        (True, pytest.approx(0, abs=n_records / 8)),
    ):
        df = read_csv(spark, str(tmp_path), SCHEMA, split)
        partition_sizes = [
            n for _, n in rows(df.groupBy(F.spark_partition_id()).count())
        ]
        assert (
            sum(partition_sizes) == n_records
            and max(partition_sizes) == expected_max_size
        )


@pytest.mark.parametrize(
    "text",
    [
        '\ufeffa,"b\nc"\n1,2\n\n3,',
        '\n\na,b\n"",x\n',
        "a,b\n",
        "a\n \n#\n",
        'A,b\n"1",2',
    ],
)
def test_split_read_handles_unusual_headers_and_blank_lines(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path), split=split) for split in (True, False)
    )
    assert split_df.dtypes == unsplit_df.dtypes and to_multiset(
        split_df
    ) == to_multiset(unsplit_df)


def test_unnamed_index_column_gets_default_name(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",title\n0,Alone\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "_c0": 0,
        "title": "Alone",
    }


@pytest.mark.parametrize("body", ['1,"open\n2,b\n', '1,"a"b\n', "1,a,b\n"])
def test_raises_on_malformed_quoting_or_wrong_field_count(spark, tmp_path, body):
    (tmp_path / "export.csv").write_text(f"n,s\n{body}")
    with pytest.raises(Exception, match="doesn't have 2 well-quoted fields"):
        read_csv(spark, str(tmp_path), "n int, s string").count()


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, small_splits):
    raw_to_parsed = {
        '5" disk': '5" disk',
        'a""b': 'a""b',
        'end"': 'end"',
        '"two\n""lines"""': 'two\n"lines"',
        "x": "x",
    }
    raw_fields = Random(0).choices(list(raw_to_parsed), k=900)
    (tmp_path / "export.csv").write_text(
        "n,s\n" + "".join(f"{n},{field}\n" for n, field in enumerate(raw_fields))
    )
    split_df, unsplit_df = (
        read_csv(spark, str(tmp_path), "n int, s string", split)
        for split in (True, False)
    )
    assert (
        to_multiset(split_df)
        == to_multiset(unsplit_df)
        == to_multiset(enumerate(map(raw_to_parsed.get, raw_fields)))
    )


def test_record_boundaries_match_sequential_reader_on_random_text(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    expected = []
    for seed, quote_weight in enumerate([0.1, 0.5, 2, 5]):
        text = (
            "".join(Random(seed).choices('",\na', [quote_weight, 3, 2, 1], k=2000))
            + "\n"
        )
        (tmp_path / f"{seed}.csv").write_text(text)
        lines = text.splitlines(keepends=True)
        n_lines_read = 0
        for fields in (reader := csv.reader(lines)):
            expected += (
                [("".join(lines[n_lines_read : reader.line_num])[:-1],)]
                if fields
                else []
            )
            n_lines_read = reader.line_num
    assert to_multiset(
        read_records(spark, str(tmp_path), "\n").select("record")
    ) == to_multiset(expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_rejects_malformed_records_without_affecting_valid_records(
    spark, tmp_path, small_splits, ending
):
    valid = {
        '1,"a\nb",2020-02-29': (1, "a\nb", date(2020, 2, 29)),
        ',"",': (None, "", None),
        '2,5",': (2, '5"', None),
    }
    invalid = {
        "3": "field count",
        "4,a,,": "field count",
        '5,"a\n"b,': "quoting",
        "x,a,": "value",
        "6,a,May": "value",
    }
    records = Random(0).choices([*valid, *invalid], k=900)
    (tmp_path / "export.csv").write_text(
        ending.join(["n,reason,day", *records, '7,"cut off']), newline=""
    )
    result = read_csv_with_rejects(
        spark, str(tmp_path), "n int, reason string, day date"
    )
    assert to_multiset(result.rows) == to_multiset(
        valid[record] for record in records if record in valid
    )
    expected_rejects = [
        (record, invalid[record]) for record in records if record in invalid
    ]
    assert to_multiset(result.rejects) == to_multiset(
        [*expected_rejects, ('7,"cut off', "quoting")]
    )


def test_load_csv_publishes_rows_and_rejects_only_if_header_matches(spark, tmp_path):
    (tmp_path / "export.csv").write_text("n,s\n1,a\nx,b\n")
    main(["load-csv", f"{tmp_path}/export.csv", "n int, s string", f"{tmp_path}/out"])
    with pytest.raises(Exception, match="header doesn't match"):
        main(
            ["load-csv", f"{tmp_path}/export.csv", "s string, n int", f"{tmp_path}/out"]
        )
    store = TableStore(spark, f"{tmp_path}/out")
    assert rows(store.read("rows")) == [(1, "a")] and rows(store.read("rejects")) == [
        ("x,b", "value")
    ]
