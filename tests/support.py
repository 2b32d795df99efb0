"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import TABLE_SCHEMAS, as_struct

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(name: str) -> str:
    """Return the path of the named test dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def make_arrow_table(schema: str, records: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name; dict records may omit null columns."""
    spark_schema = as_struct(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(spark_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_df(schema: str, records: Iterable[tuple | dict] = ()) -> DataFrame:
    """Build a DataFrame from the same arguments as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, records), TABLE_SCHEMAS.get(schema, schema)
    )


def evaluate_expression(
    expression: Column, data_type: str, inputs: Iterable[object]
) -> list:
    """Evaluate an expression with each input as column ``x`` and return the results in input order."""
    indexed_df = make_df(f"n int, x {data_type}", enumerate(inputs)).repartition(1)
    return [value for _, value in sorted(rows(indexed_df.select("n", expression)))]


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(source: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(rows(source) if isinstance(source, DataFrame) else source)


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the ``with`` block."""
    group_id = uuid4().hex
    job_ids = []
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def count_shuffled_rows(df: DataFrame, column_name: str) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle that includes the given column."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    for node in nodes:
        if node.nodeName() == "Exchange" and column_name in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = map(node.children().apply, range(node.children().size()))
        nodes.extend(
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        )
    return counts


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query, and return the row count."""
    cursor = duckdb_over(folder).cursor()
    relation = cursor.sql(sql)
    duckdb_types = [str(data_type).lower() for data_type in relation.types]
    assert df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(data_type, data_type))
        for name, data_type in zip(relation.columns, duckdb_types)
    ]
    actual = to_multiset(df)
    expected = to_multiset(relation.fetchall())
    extra_rows = sorted((actual - expected).elements(), key=_sort_key)
    missing_rows = sorted((expected - actual).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"only in Spark: {extra_rows[:3]}; only in DuckDB: {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"Spark: {actual_row}; DuckDB: {expected_row}"
    return actual.total()


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted
