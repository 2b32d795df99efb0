"""Parse the data provider's responses, each a JSON array of pagination metadata followed by a list of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import extract_leading_year
from tallyhouse.operators.columns import has_value, with_computed_once
from tallyhouse.sources.json_files import read_json

RECORDS_SCHEMA = """array<struct<
    indicator: struct<value: string>, country: struct<value: string>, date: string, value: double>>"""
LANDED_SCHEMA = "call_id bigint, response string"

# The first and last year that a collection covers.
YEARS = (2012, 2017)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "end of response"


def with_parsed_records(df: DataFrame, response: Column) -> DataFrame:
    """Add ``records``, which is null unless the response is a valid JSON array whose second element is an array of objects.

    Spark's parser stops after the first JSON value. To detect trailing content, an end marker is appended and the
    response is accepted only if that marker is the next value parsed.
    """
    with_marker = F.concat(F.lit("["), response, F.lit(f',["{_END_MARKER}"]]'))
    records_json = F.get(F.get("_marked", 0), 1)
    is_fully_parsed = F.get("_marked", 1) == F.array(F.lit(_END_MARKER))
    is_quoted = (
        response.contains('"[') & F.get_json_object(response, "$[1][0]").isNull()
    )
    parsed = F.from_json(
        F.when(
            is_fully_parsed & records_json.startswith("[") & ~is_quoted, records_json
        ),
        RECORDS_SCHEMA,
        _STRICT_JSON,
    )
    with_envelope = df.withColumn(
        "_marked", F.from_json(with_marker, "array<array<string>>", _STRICT_JSON)
    )
    records = F.when(
        F.forall("_parsed", lambda record: record.isNotNull()), F.col("_parsed")
    )
    return with_computed_once(
        with_envelope.withColumn("_parsed", parsed), "records", records
    ).drop("_marked", "_parsed")


def parse_pagination(response: Column) -> Column:
    """Parse ``page`` and ``pages`` from the response header. Each is null unless it is a JSON integer."""
    header = F.when(
        response.rlike(r"\A\s*\[\s*\{"), F.get_json_object(response, "$[0]")
    )
    return F.from_json(header, "page bigint, pages bigint", _STRICT_JSON)


def extract_entries(
    records: Column, years: tuple[int, int] = YEARS, keep_zero: bool = False
) -> Column:
    """Extract ``pos``, ``country``, ``year`` and ``value`` from records that have a value and a year within ``years``.

    The provider encodes missing values as null or 0, so zeros are dropped unless ``keep_zero`` is set.
    """

    def to_entry(record: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("pos"),
            record["country"]["value"].alias("country"),
            extract_leading_year(record["date"]).alias("year"),
            record["value"].alias("value"),
        )

    return F.filter(
        F.transform(records, to_entry),
        lambda entry: has_value(entry["value"], keep_zero)
        & entry["year"].between(*years),
    )


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Explode each valid ``response`` into one row per raw record. Invalid responses are dropped."""
    parsed = with_parsed_records(responses, F.col("response"))
    return parsed.select(
        "call_id", F.posexplode("records").alias("pos", "record")
    ).select(
        "call_id",
        "pos",
        F.col("record.indicator.value").alias("indicator_value"),
        F.col("record.country.value").alias("country"),
        F.col("record.date").alias("period"),
        "record.value",
    )


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines of ``call_id`` and ``response``, deduplicate by ``call_id`` and explode the records."""
    return parse_envelopes(
        read_json(spark, path, LANDED_SCHEMA).dropDuplicates(["call_id"])
    )
