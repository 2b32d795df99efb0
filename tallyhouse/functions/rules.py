"""Predicates for data quality audits. As in a SQL CHECK constraint, only false is a violation; null passes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.names import column


def exactly_one_non_null(*values: Column | str) -> Column:
    """Return whether exactly one of the values is non-null."""
    return sum(column(value).isNotNull().cast("int") for value in values) == 1


def within_max_length(text: Column | str, max_length: int) -> Column:
    """Return whether a string has at most ``max_length`` code points."""
    return F.length(text) <= max_length
