"""Date and time parsing and formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import column

# Tried in this order, so 03/04/2015 is 4 March and 25/04/2015 is 25 April.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "d": "[0-9]{1,2}",
}


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the full, untrimmed string with the first numeric format that yields a valid date, or return null."""
    text = column(text)
    return F.coalesce(
        *[
            F.when(text.rlike(_date_format_to_regex(fmt)), F.try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def format_day_first(date: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy``, such as ``25/04/2015``."""
    return F.date_format(date, "dd/MM/yyyy")


def format_iso_timestamp(utc_time: Column | str) -> Column:
    """Format a timezone-naive UTC timestamp as ISO 8601, truncated to seconds, such as ``2020-03-02T08:05:09Z``.

    ``date_format`` would convert through the session time zone and shift timestamps in its daylight-saving gap.
    """
    text = column(utc_time).cast("string")
    return F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z")
    )


def extract_leading_year(period: Column | str) -> Column:
    """Extract the leading four-digit year from a label such as ``2014`` or ``2014Q3``, or return null."""
    period = column(period)
    return F.when(
        period.rlike(r"\A[0-9]{4}"), F.substring(period, 1, 4).try_cast("int")
    )


def _date_format_to_regex(fmt: str) -> str:
    """Build a regex for strings in date format ``fmt``. Checking it first avoids a parse failure per mismatched row."""
    tokens = re.findall(r"y+|M+|d+|.", fmt)
    if any(token.isalpha() and token not in _FIELD_PATTERNS for token in tokens):
        raise ValueError(
            f"A date format may use only the fields {', '.join(_FIELD_PATTERNS)}: {fmt!r}"
        )
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
