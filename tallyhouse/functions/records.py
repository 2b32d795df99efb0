"""Parsing for string columns that contain a list of flat records, serialized as JSON or as a Python literal.

Values are never evaluated as code. A single regex pass validates the whole string and, for a Python literal, extracts
the requested fields into JSON, which Spark's JSON parser then reads. Every repeated group is possessive, so matching
takes linear time and constant stack space regardless of input length.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.names import column

_WHITESPACE = r"[ \t\r\n]*+"
_COLON = f"{_WHITESPACE}:{_WHITESPACE}"
_EXPONENT = "(?:[eE][+-]?[0-9]++)?+"
_NUMBER = rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+{_EXPONENT}"

_JSON_STRING = (
    r'"[^"\\\x00-\x1f]*(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*)*+"'
)
_JSON_FIELD = (
    f"{_JSON_STRING}{_COLON}(?:{_JSON_STRING}|{_NUMBER}|null|true|false){_WHITESPACE}"
)
_JSON_RECORD = rf"\{{{_WHITESPACE}(?:{_JSON_FIELD}(?:,{_WHITESPACE}{_JSON_FIELD})*+)?\}}{_WHITESPACE}"
_JSON_LIST = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_JSON_RECORD}(?:,{_WHITESPACE}{_JSON_RECORD})*+)?\]{_WHITESPACE}\z"

_PYTHON_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}+|[^xuUN\x00])"
_PYTHON_STRING = "|".join(
    rf"{quote}[^{quote}\\\r\n\x00]*(?:{_PYTHON_ESCAPE}[^{quote}\\\r\n\x00]*)*+{quote}"
    for quote in "'\""
)
_PYTHON_VALUE = rf"{_PYTHON_STRING}|{_NUMBER}|None|True|False|-?\.[0-9]++{_EXPONENT}"
# Python 2 prefixes Unicode string literals with u.
_STRING_PREFIX = """(?:[uU](?=['"]))?+"""

# Each extracted value is prefixed with the sentinel \N, an escape that never occurs in valid input. These replacements
# convert None/True/False to JSON, add missing leading zeros, set missing fields to null and strip remaining sentinels.
_JSON_REPLACEMENTS = {
    r":\NNone": ":null",
    r":\NTrue": ":true",
    r":\NFalse": ":false",
    r":\N.": ":0.",
    r":\N-.": ":-0.",
    r":\N ": ":null",
    r":\N": ":",
}


def decode_records(col: Column | str, schema: str) -> Column:
    """Parse a serialized list into an array of structs, with ``schema`` as DDL such as ``"id bigint, name string"``.

    Null or malformed input returns null. Missing fields are null, and fields not in the schema are ignored.
    """
    col = column(col)
    json_text = F.when(col.rlike(_JSON_LIST), col).otherwise(
        _python_literal_to_json(col, StructType.fromDDL(schema).names)
    )
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    return F.from_json(json_text, f"array<struct<{schema}>>", options)


def decode_field(col: Column | str, field: str) -> Column:
    """Extract one string field from every record in a serialized list into an array, preserving order and nulls."""
    return decode_records(col, f"`{field}` string").getField(field)


def concat_sorted_field(
    records: Column | str, field: str, separator: str = ","
) -> Column:
    """Concatenate one field from every record, sorted by code point. Duplicates are kept and nulls are skipped."""
    return F.array_join(F.sort_array(column(records).getField(field)), separator)


def first_record_field(records: Column | str, field: str) -> Column:
    """Return a field of the first record, or null if there are no records."""
    return F.get(column(records), 0).getField(field)


def _python_literal_to_json(col: Column, field_names: Sequence[str]) -> Column:
    """Convert the named fields of a Python literal to JSON. Malformed input produces invalid JSON.

    Each match is one record and starts where the previous match ended. The closing bracket is copied only from the end
    of the input; at the first syntax error, the remaining input is consumed without emitting the bracket.
    """
    capture_patterns = [
        f"""(?:'{key}'|"{key}"){_COLON}{_STRING_PREFIX}({_PYTHON_VALUE})"""
        for key in map(re.escape, field_names)
    ]
    field_pattern = "|".join(
        [
            *capture_patterns,
            f"(?:{_PYTHON_STRING}){_COLON}{_STRING_PREFIX}(?:{_PYTHON_VALUE})",
        ]
    )
    record_pattern = rf"\{{{_WHITESPACE}(?:{_STRING_PREFIX}(?:{field_pattern}){_WHITESPACE}(?:,{_WHITESPACE}|(?=\}})))*+\}}{_WHITESPACE}"
    prefix = rf"(?:\A{_WHITESPACE}\[{_WHITESPACE}|(?!\A))"
    suffix = rf"(?:,?{_WHITESPACE}(\]){_WHITESPACE}\z|,{_WHITESPACE})"
    template = ",".join(
        rf'"{name}":\\N${group} ' for group, name in enumerate(field_names, start=1)
    )
    text = F.regexp_replace(
        col,
        rf"(?s)\G(?:{prefix}{record_pattern}{suffix}|.+)",
        f"{{{template}}}${len(field_names) + 1},",
    )
    for search, replacement in _JSON_REPLACEMENTS.items():
        text = F.replace(text, F.lit(search), F.lit(replacement))
    text = F.concat(F.lit("["), F.btrim(text, F.lit(",")))
    pieces = F.regexp_extract_all(text, F.lit(rf"[^\\]+|{_PYTHON_ESCAPE}"), 0)
    return F.when(
        col.contains("\\"),
        F.array_join(F.transform(pieces, _python_escape_to_json), ""),
    ).otherwise(text)


def _python_escape_to_json(piece: Column) -> Column:
    """Convert a Python escape sequence to JSON. Plain text and escapes the JSON parser supports are unchanged."""
    is_octal = piece.rlike(r"\A\\[0-7]")
    code = F.when(is_octal, F.conv(F.substring(piece, 2, 3), 8, 10)).otherwise(
        F.conv(F.substring(piece, 3, 8), 16, 10)
    )
    return (
        F.when(~piece.rlike(r"""\A\\[^\\'"bfnrtu]"""), piece)
        .when(piece.rlike(r"\A\\[0-7xU]"), _code_point_to_json(code.try_cast("int")))
        .when(piece == r"\a", r"\u0007")
        .when(piece == r"\v", r"\u000b")
        .when(piece == "\\\n", "")
        .otherwise(F.concat(F.lit("\\"), piece))
    )


def _code_point_to_json(code: Column) -> Column:
    high = F.shiftright(code - 0x10000, 10) + 0xD800
    low = code % 0x400 + 0xDC00
    surrogate_pair = F.format_string(r"\u%04x\u%04x", high, low)
    return F.when(code > 0xFFFF, surrogate_pair).otherwise(
        F.format_string(r"\u%04x", code)
    )
