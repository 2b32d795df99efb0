"""Lossless reading and writing of CSV files with a header row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.names import column
from tallyhouse.operators.columns import with_computed_once
from tallyhouse.sources.csv_splits import (
    unquote_field,
    read_records,
    extract_raw_fields,
)
from tallyhouse.sources.schemas import as_struct
from tallyhouse.sources.scratch import materialize

# Quotes inside a quoted field are escaped by doubling. There is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as its null marker, then nulls every field that equals the marker. Using Unicode
# noncharacters as the marker distinguishes "" (empty string) from an unquoted empty field (null).
_NULL_MARKER = "\uffff\ufdd0null\ufdd0\uffff"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity)|NaN)\z"

# Candidate types for schema inference, from narrowest to widest.
_WIDENING_TYPES = ("bigint", "decimal(38,0)", "double", "string")


class CsvReadResult(NamedTuple):
    """The valid ``rows`` of a CSV read and its ``rejects``, each with the raw ``record`` and a rejection ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Nulls become unquoted empty fields and empty strings a pair of quotes."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    split: bool = True,
) -> DataFrame:
    """Read CSV files that may contain multiline fields, failing on a header mismatch or malformed record.

    Without a schema, column types are inferred in one extra pass over all records, and every empty field is read as
    null. Records may end in LF or CRLF, but the two must not be mixed.

    With ``split``, even a single file is read in parallel (see ``csv_splits``), at the cost of a second scan and a
    shuffle. An export that already consists of many files is faster to read with ``split=False``, one task per file.
    """
    line_ending = _detect_line_ending(spark, path)
    reader = spark.read.options(
        **_CSV_OPTIONS,
        lineSep=line_ending,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
    )
    if schema is not None and split:
        return _parsed(read_records(spark, path, line_ending), as_struct(schema))
    if schema is not None:
        return reader.schema(schema).csv(path, nullValue=_NULL_MARKER)
    raw_df = reader.csv(path)
    if split:
        parsed_df = _parsed(read_records(spark, path, line_ending), raw_df.schema)
        raw_df = materialize(
            parsed_df.select(
                *[
                    F.nullif(column(name), F.lit("")).alias(name)
                    for name in raw_df.columns
                ]
            )
        )
    return with_inferred_types(raw_df)


def read_csv_with_rejects(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> CsvReadResult:
    """Read CSV files in splits like ``read_csv``, but return malformed records as rejects instead of failing.

    The rejection reason is ``quoting``, ``field count`` or ``value`` (a field doesn't match its column type). An
    unclosed quote pulls all lines up to the next quote into its record. A header mismatch is still an error. The files
    are parsed once, into a scratch table that backs both results.
    """
    schema = as_struct(schema)
    records_df = read_records(spark, path, _detect_line_ending(spark, path))
    data_df = with_computed_once(
        records_df, "fields", extract_raw_fields(F.col("record"))
    ).where(_is_data_record(schema))
    reason = F.coalesce(
        _malformed_reason(schema), F.when(F.col("typed.unread").isNotNull(), "value")
    )
    validated_df = with_computed_once(
        data_df, "typed", _parse_typed_fields(schema, "PERMISSIVE")
    ).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    row = F.when(is_valid, F.struct(*_build_output_columns(schema)))
    record = F.when(~is_valid, F.col("record"))
    result_df = materialize(
        validated_df.select(row.alias("row"), record.alias("record"), "reason")
    )
    return CsvReadResult(
        result_df.where(is_valid).select("row.*"),
        result_df.where(~is_valid).drop("row"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest numeric type that fits all its values, if there is one.

    Spark's built-in inference would also convert strings such as ``true``, ``3d`` or ``10:30`` to other types.
    """
    type_ranks = df.agg(
        *[F.max(_infer_type_rank(column(name))) for name in df.columns]
    ).first()
    types = ["string" if rank is None else _WIDENING_TYPES[rank] for rank in type_ranks]
    return df.select(
        *[
            column(name).cast(dtype).alias(name)
            for name, dtype in zip(df.columns, types)
        ]
    )


def _parsed(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of ``read_records`` into typed rows, failing on any malformed record."""
    malformed_error = _raise_record_error(
        f"A CSV record doesn't have {len(schema)} well-quoted fields: "
    )
    is_data = F.when(_malformed_reason(schema).isNotNull(), malformed_error).otherwise(
        _is_data_record(schema)
    )
    data_df = with_computed_once(
        records_df, "fields", extract_raw_fields(F.col("record"))
    ).where(is_data)
    return data_df.withColumn("typed", _parse_typed_fields(schema, "FAILFAST")).select(
        *_build_output_columns(schema)
    )


def _malformed_reason(schema: StructType) -> Column:
    """Return the reason a ``record`` is malformed given its ``fields``, or null if it is well-formed."""
    has_invalid_quoting = F.array_join("fields", ",") != F.col("record")
    return F.when(has_invalid_quoting, "quoting").when(
        F.size("fields") != len(schema), "field count"
    )


def _is_data_record(schema: StructType) -> Column:
    """Build a predicate that filters out headers and raises an error if a header doesn't match the schema."""
    header_names = F.transform(
        "fields", lambda field: F.lower(F.coalesce(unquote_field(field), F.lit("")))
    )
    # Spark names columns with an empty header _c0, _c1 and so on.
    expected_names = F.lit(
        [
            "" if name == f"_c{index}" else name.lower()
            for index, name in enumerate(schema.names)
        ]
    )
    is_mismatch = (header_names != expected_names) | _malformed_reason(
        schema
    ).isNotNull()
    return F.when(~F.col("is_header"), True).when(
        is_mismatch, _raise_record_error("A CSV header doesn't match the schema: ")
    )


def _parse_typed_fields(schema: StructType, mode: str) -> Column:
    """Parse the non-string ``fields`` with Spark's CSV parser, using ``unread`` as the corrupt record column."""
    types_by_index = {
        index: field.dataType
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    }
    # Prepend a non-empty placeholder field so the parser never treats the line as blank.
    line = F.concat_ws(
        ",", F.lit("x"), *[F.get("fields", index) for index in types_by_index]
    )
    parse_schema = StructType(
        [
            StructField(f"at{index}", dtype)
            for index, dtype in {"": StringType(), **types_by_index}.items()
        ]
    )
    options = {
        "escape": '"',
        "mode": mode,
        "nullValue": _NULL_MARKER,
        "columnNameOfCorruptRecord": "unread",
    }
    return F.from_csv(line, parse_schema.add("unread", "string").toDDL(), options)


def _build_output_columns(schema: StructType) -> list[Column]:
    def get_field_value(index: int, field: StructField) -> Column:
        is_string = isinstance(field.dataType, StringType)
        return (
            unquote_field(F.get("fields", index))
            if is_string
            else F.col(f"typed.at{index}")
        )

    return [
        get_field_value(index, field).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _raise_record_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.left("record", F.lit(200))))


def _detect_line_ending(spark: SparkSession, path: str | list[str]) -> str:
    """Detect the line ending from a header. Spark's auto-detection would also convert CRLF inside quotes to LF."""
    header = (
        spark.read.text(path, lineSep="\n")
        .where("_metadata.file_block_start = 0")
        .first()
    )
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _infer_type_rank(value: Column) -> Column:
    fits_bigint, fits_decimal = (
        value.try_cast(dtype).isNotNull() for dtype in _WIDENING_TYPES[:2]
    )
    integer_rank = F.when(fits_bigint, 0).when(fits_decimal, 1).otherwise(2)
    return (
        F.when(value.rlike(_INTEGER_PATTERN), integer_rank)
        .when(value.rlike(_NUMBER_PATTERN), 2)
        .when(value.isNotNull(), 3)
    )
