"""Bloom filtering to drop non-matching rows before they are shuffled for a join.

A key set too large to broadcast still fits in a Bloom filter, whose size is bounded regardless of cardinality. The
filter has a few false positives but no false negatives, so results are unchanged as long as the exact join follows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4

# 16 MiB, enough for eight million keys.
MAX_WORDS = 2**21


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], max_words: int = MAX_WORDS
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``build_df``, plus a few false positives. Lazy, and doesn't shuffle ``df``."""
    return df.where(may_match(df, build_df, keys, max_words))


def may_match(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], max_words: int = MAX_WORDS
) -> Column:
    """Build the predicate for ``apply_bloom_filter``. It is deterministic and never null.

    The filter has one word per four distinct keys, up to ``max_words``. Beyond that, the false positive rate rises.
    Only the filter's words are collected in one task and sent to all tasks. ``build_df`` is scanned twice.
    """
    key_hash = F.xxhash64(
        *[column(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    required_words = F.floor(F.approx_count_distinct(key_hash) / _KEYS_PER_WORD) + 1
    n_words = build_df.agg(F.least(required_words, F.lit(max_words))).scalar()
    positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        ],
    )

    def get_word_index(n: Column) -> Column:
        return (F.shiftrightunsigned(key_hash, 32) % n).cast("int")

    slots = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(0), n_words - 1))
    )
    masks = build_df.select(
        get_word_index(n_words).alias("word"), mask.alias("bits")
    ).union(slots.selectExpr("*", "0L"))
    words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    # Each reference to the filter, even just for its size, adds another copy to what the driver sends with every stage.
    return F.get(bloom, get_word_index(n_words)).bitwiseAND(mask) == mask
