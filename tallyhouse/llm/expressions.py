"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Cast ``text`` to a string, replacing null with the empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8 bytes with U+FFFD, since Python would fail to decode them."""
    return F.make_valid_utf8(text_or_empty(text))


def match_count(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def word_count(text: Column | str = "text") -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return match_count(text_or_empty(text), WORD_PATTERN)


def assign_fold(n_folds: int) -> Column:
    """Assign each document a zero-based fold: the CRC-32 of its id as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def is_sampled(fraction: Column | float, seed: int = 0) -> Column:
    """Return true for a random ``fraction`` of documents. Sampling hashes the id, so task retries are deterministic."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(2**53)
        < fraction
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {existing.lower() for existing in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    The struct is passed through a single-row generator. Otherwise Spark would inline its expression into every
    downstream filter on one of the fields and recompute it there.
    """
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct)))
    return with_struct.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
