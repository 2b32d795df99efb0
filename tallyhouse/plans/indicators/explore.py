"""Exploratory queries on the call log, each demonstrating one operator on a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp, extract_leading_year
from tallyhouse.operators.columns import drop_missing
from tallyhouse.operators.joins import lookup_first
from tallyhouse.operators.merge import assign_ids
from tallyhouse.plans.indicators.calls import filter_calls_by_verb
from tallyhouse.plans.indicators.responses import parse_envelopes
from tallyhouse.sources.catalog import read_table


def filled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's records that have a non-null, non-zero value."""
    return drop_missing(_records(spark, data_dir), "value")


def period_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's records per period label, and add the label's four-digit and two-digit year."""
    periods = (
        _records(spark, data_dir).groupBy("period").agg(F.count("*").alias("n_records"))
    )
    with_year = periods.withColumn("year", extract_leading_year("period"))
    return with_year.withColumn(
        "short_year", F.substr(F.col("year").cast("string"), F.lit(3))
    )


def call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each logged call as an ISO 8601 string."""
    return read_table(spark, data_dir, "indicator_calls").select(
        "call_id", format_iso_timestamp("called_at").alias("stamp")
    )


def latest_calls(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` most recent rows of the call log."""
    calls = read_table(spark, data_dir, "indicator_calls").select(
        "call_id", "called_at", "verb", "indicator_code"
    )
    return calls.orderBy(F.desc("called_at"), F.desc("call_id")).limit(n)


def first_logged_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first logged import with the same indicator code for each ``get`` call."""
    calls = read_table(spark, data_dir, "indicator_calls")
    imports = calls.where("verb = 'import'").selectExpr(
        "indicator_code", "call_id AS import_id", "called_at"
    )
    return lookup_first(
        imports,
        filter_calls_by_verb(calls, "get", "indicator_code"),
        ["indicator_code"],
        "import_id",
    )


def numbered_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an id to each indicator code in the log, in order of first occurrence."""
    calls = read_table(spark, data_dir, "indicator_calls").dropna(
        subset=["indicator_code"]
    )
    return assign_ids(
        calls.groupBy("indicator_code").agg(F.min("call_id").alias("first_call")),
        ["first_call"],
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_envelopes(
        filter_calls_by_verb(
            read_table(spark, data_dir, "indicator_calls"), "import", "response"
        )
    )
