"""Synthetic documents for testing the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "an ed er ha in le on or re sh st th ti tion ing".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "?!",
    "é\u00a0ü\u2003 \x1c漢字 😀\x00",
    "Ab\x0bcD\x0c ÉÉ  \n\n x ",
]

# Column names that the operators use internally, in varying case, plus one that needs quoting.
CONFLICTING_COLUMNS = "row Record score size group range draw length piece count word kept spans n_words n_tokens a.b".split()


def generate_text(
    rng: Random,
    n_words: int,
    syllables: list[str] = SYLLABLES,
    common: str = "the of a and is",
) -> str:
    """Generate a text of synthetic words mixed with common stop words."""

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(common.split()) if rng.random() < 0.3 else synthetic_word

    return " ".join(generate_word() for _ in range(n_words))


def make_near_duplicate(rng: Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` random word substitutions."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of the texts, with sequential ids starting at 0."""
    return make_df("doc_id bigint, text string", enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    case_map = str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))
