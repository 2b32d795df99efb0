"""Parsers for sort specs such as ``-creation_time,+indicator`` and top/bottom-N specs such as ``+3`` or ``-5``.

Each syntax is defined by one regex, shared by the scalar and column functions. Input is not trimmed, and a null or
empty spec means no ordering is requested.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import column

# An optional sign and a count from 1 to 100; leading zeros are allowed.
_TOP_SPEC = "([+-]?)0*(100|[1-9][0-9]?)"


def parse_top_spec(spec: str | None) -> int:
    """Return N for the top N, -N for the bottom N or 0 for all rows. Raises ``ValueError`` for an invalid spec."""
    if not spec:
        return 0
    match = re.fullmatch(_TOP_SPEC, spec)
    if not match:
        raise ValueError(f"Expected N, +N or -N with N from 1 to 100, not {spec!r}")
    return int("".join(match.groups()))


def parse_top_spec_column(spec: Column | str) -> Column:
    """Column version of ``parse_top_spec``. An invalid spec returns null."""
    spec, pattern = column(spec), rf"\A{_TOP_SPEC}\z"
    return F.when(_is_null_or_empty(spec), 0).when(
        spec.rlike(pattern), F.regexp_replace(spec, pattern, "$1$2").try_cast("int")
    )


def parse_sort_spec(spec: str | None, allowed_keys: Sequence[str]) -> list[Column]:
    """Return sort expressions with nulls last. Raises ``ValueError`` for an unknown key, bad sign or empty token."""
    if not spec:
        return []
    if not re.fullmatch(_sort_pattern(allowed_keys), spec):
        raise ValueError(
            f"Expected comma-separated, optionally signed keys out of {', '.join(allowed_keys)}: {spec!r}"
        )
    return [
        (
            column(token[1:]).desc_nulls_last()
            if token[0] == "-"
            else column(token.removeprefix("+")).asc_nulls_last()
        )
        for token in spec.split(",")
    ]


def is_valid_sort_spec(spec: Column | str, allowed_keys: Sequence[str]) -> Column:
    """Return whether ``parse_sort_spec`` would accept the column's value."""
    spec = column(spec)
    return _is_null_or_empty(spec) | spec.rlike(rf"\A{_sort_pattern(allowed_keys)}\z")


def _sort_pattern(allowed_keys: Sequence[str]) -> str:
    token = "[+-]?(?:" + "|".join(map(re.escape, allowed_keys)) + ")(?![^,])"
    return f"{token}(?:,{token})*+"


def _is_null_or_empty(spec: Column) -> Column:
    return spec.isNull() | (spec == "")
