"""Validate and run the stored SQL that defines groups. It comes from input data, so it is untrusted."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallyhouse.session import QUERY_ERRORS, get_root_cause, run_concurrently
from tallyhouse.sources.catalog import create_literal_df
from tallyhouse.sources.scratch import create_scratch_folder

_RESULT_SCHEMA = "query_key string, is_text boolean, member string, error string"

# Built-in functions that call Java methods through reflection.
_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")
# Matches reflection calls, shared catalog functions, dynamic identifiers and script transforms in parsed plan JSON.
_EXTERNAL_FUNCTION_PATTERN = re.compile(
    rf'\.UnresolvedFunction","num-children":\d+,"nameParts":"\[({"|".join(_REFLECTION_FUNCTIONS)}|[^"]*, [^"]*)\]"'
    r'|"class":"[\w.]*(WithUnresolvedIdentifier|ScriptTransformation)"',
    re.IGNORECASE,
)
# Matches lines of an analysed plan that read a table, view or file, or call a UDF.
_EXTERNAL_RELATION_PATTERN = re.compile(
    r"(?m)^[\s:|+-]*(View|Relation\w*|SubqueryAlias \S+\.\S+) |Hive\w+#"
)


class Sandbox:
    """An isolated session for stored queries that inherits the caller's config but not its views or functions.

    Variable substitution (``${...}``) is disabled so the SQL runs exactly as validated. Java reflection functions are
    dropped from the registry so they cannot be called, however their names are spelled.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._session = spark.newSession()
        self._names = ", ".join(tables)
        for name, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(name):
                self._session.conf.set(name, value)
        self._session.conf.set("spark.sql.variable.substitute", "false")
        state = self._session._jsparkSession.sessionState()
        self._parser = state.sqlParser()
        for name in _REFLECTION_FUNCTIONS:
            state.functionRegistry().dropFunction(
                self._parser.parseFunctionIdentifier(name)
            )
        for name, table in tables.items():
            table.createGlobalTempView(global_view := f"handover_{uuid4().hex}")
            self._session.table(f"global_temp.{global_view}").createTempView(name)
            spark.catalog.dropGlobalTempView(global_view)
        self._stand_ins = ", ".join(
            f"{name} AS (SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {column}' for column, dtype in table.dtypes)})"
            for name, table in tables.items()
        )

    def query(self, sql_text: str) -> DataFrame:
        """Validate and run one read-only query over the allowed tables. It must return one integer or string column.

        Function calls are checked in the parsed plan, before resolution. The query is then planned with stub CTEs in
        place of the allowed tables, so any remaining scan is unauthorised. Validation failures raise ``ValueError`` or
        a Spark exception.
        """
        sql_text = sql_text.strip().removesuffix(";")
        if _EXTERNAL_FUNCTION_PATTERN.search(
            self._parser.parseQuery(sql_text).toJSON()
        ):
            raise ValueError("A stored query may not call code outside SQL")
        subquery = f"SELECT * FROM (\n{sql_text}\n)"
        (explain_row,) = self._session.sql(
            f"EXPLAIN EXTENDED WITH {self._stand_ins} {subquery}"
        ).collect()
        if _EXTERNAL_RELATION_PATTERN.search(explain_row[0]):
            raise ValueError(f"A stored query may read only {self._names}")
        result = self._session.sql(subquery)
        if len(result.schema) != 1 or not isinstance(
            result.schema[0].dataType, (IntegralType, StringType)
        ):
            raise ValueError(
                "A stored query must return one column of integers or text"
            )
        return result


def query_key(sql_col: str) -> Column:
    """Return the SHA-256 hash of the SQL text in ``sql_col``, for use as a compact key."""
    return F.sha2(sql_col, 256)


def run_stored_queries(
    queries: DataFrame, tables: Mapping[str, DataFrame], batch_size: int = 64
) -> DataFrame:
    """Run each distinct query in a single-column DataFrame against ``tables``, batching to support any number of them.

    Each query produces a status row with a null ``member`` and either ``error`` or ``is_text`` set, plus its non-null
    values as strings, including duplicates. Queries run as separate jobs, so one failure does not affect the others.
    """
    spark = queries.sparkSession
    output_dir = create_scratch_folder(spark, "queries")
    sandbox = Sandbox(spark, tables)

    def run_query(sql_text: str, key: str) -> tuple:
        try:
            result = sandbox.query(sql_text).toDF("member")
            members = result.select(
                F.lit(key).alias("query_key"), F.col("member").cast("string")
            )
            members.dropna().write.parquet(f"{output_dir}/members-{key}")
        except (*QUERY_ERRORS, ValueError) as error:
            return key, None, None, get_root_cause(error)
        return key, isinstance(result.schema[0].dataType, StringType), None, None

    distinct_queries = (
        queries.toDF("text").dropna().distinct().select("text", query_key("text"))
    )
    for batch_id, batch in enumerate(
        batched(distinct_queries.toLocalIterator(), batch_size)
    ):
        status_rows = run_concurrently(
            spark, [partial(run_query, *row) for row in batch]
        )
        create_literal_df(spark, status_rows, _RESULT_SCHEMA).write.parquet(
            f"{output_dir}/outcomes-{batch_id}"
        )
    return spark.read.schema(_RESULT_SCHEMA).parquet(
        output_dir, recursiveFileLookup=True
    )
