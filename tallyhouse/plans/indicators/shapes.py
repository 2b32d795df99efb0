"""Detect schema drift in the provider's responses.

Imports read responses with a fixed schema, so a renamed field or a number that changes to a string silently becomes
null. This module parses each response once into a schemaless VARIANT and counts the inferred schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.columns import with_computed_once
from tallyhouse.operators.sizing import ensure_min_parallelism

UNREADABLE = "UNREADABLE"

_END_MARKER = '"end of text"'
# Matches the numeric types in a VARIANT schema string, but not field names with the same spelling.
_NUMBER_TYPE = r"(?<=^|<|: )(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))(?=[,>]|$)"


def parse_strict_json(text: Column) -> Column:
    """Parse text into a VARIANT, returning null unless it is exactly one JSON value with no duplicate object keys.

    Spark's parser stops after the first value, so an end marker is appended and must be the next value parsed.
    """
    with_marker = F.array(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_END_MARKER}]")))
    )
    fully_parsed = F.filter(
        with_marker,
        lambda pair: F.to_json(F.try_variant_get(pair, "$[1]", "variant"))
        == _END_MARKER,
    )
    return F.try_variant_get(F.get(fully_parsed, 0), "$[0]", "variant")


def shape_of(value: Column) -> Column:
    """Return a VARIANT's full nested schema, e.g. ``OBJECT<date: STRING, value: NUMBER>``. JSON null is ``VOID``."""
    return F.regexp_replace(F.schema_of_variant(value), _NUMBER_TYPE, "NUMBER")


def profile_response_schemas(calls: DataFrame) -> DataFrame:
    """Report how often and when each schema (``shape``) occurs in each ``part`` of the import responses.

    A response whose second element is an array is split into a ``header`` and one ``record`` per array element. Any
    other is a single ``response`` part, whose shape is ``UNREADABLE`` if ``parse_strict_json`` rejects it. Each row
    has the counts ``n_values`` and ``n_responses``, the times ``first_seen`` and ``last_seen``, and the lowest call id
    as ``example_call_id``. Duplicate calls are counted once.
    """
    imports = ensure_min_parallelism(
        calls.where(F.col("verb") == "import").select(
            "call_id", "called_at", "response"
        )
    )
    parsed = with_computed_once(
        imports, "document", parse_strict_json(F.col("response"))
    )
    record_schemas = F.transform(
        F.try_variant_get("document", "$[1]", "array<variant>"), shape_of
    )
    with_schemas = with_computed_once(parsed, "records", record_schemas)

    def build_part(name: str, schema: Column, count: Column | int = 1) -> Column:
        return F.struct(
            F.lit(name).alias("part"), schema.alias("shape"), F.lit(count).alias("n")
        )

    def build_record_part(schema: Column) -> Column:
        return build_part(
            "record",
            schema,
            F.size("records") - F.size(F.array_remove("records", schema)),
        )

    # Pre-aggregate the record counts within each row, so a response shuffles only one row per schema.
    header = build_part(
        "header", shape_of(F.try_variant_get("document", "$[0]", "variant"))
    )
    envelope_parts = F.array_append(
        F.transform(F.array_distinct("records"), build_record_part), header
    )
    fallback_parts = F.array(
        build_part(
            "response", F.coalesce(shape_of(F.col("document")), F.lit(UNREADABLE))
        )
    )
    occurrences = with_schemas.select(
        "call_id", "called_at", F.inline(F.coalesce(envelope_parts, fallback_parts))
    ).distinct()
    return occurrences.groupBy("part", "shape").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_responses"),
        F.min("called_at").alias("first_seen"),
        F.max("called_at").alias("last_seen"),
        F.min("call_id").alias("example_call_id"),
    )
