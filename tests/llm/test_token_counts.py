from __future__ import annotations

import os
from functools import cache, partial
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
)
from tallyhouse.llm.tokenizer import ChunkCache, ChunkEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import data_dir

# Fragments whose boundaries exercise edge cases in the pre-tokenization rules.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\x85\x1c'.,!?-<|>0sé漢😀",
    "'re",
    "'ll",
    "'s",
    "  ",
    "the",
    "aaa",
    "<|endoftext|>",
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def encode(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@cache
def caches() -> tuple[ChunkCache, ChunkCache]:
    return ChunkCache(partial(map, PrefixCounter(read_tokenizer()).steps)), ChunkCache(
        ChunkEncoder(read_tokenizer())
    )


@settings(max_examples=1500, derandomize=True, deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
    ).map("".join)
)
def test_prefix_token_counts_match_tokenizer(text):
    count_deltas, token_ids = (
        chunk_cache.gather(pa.array([text]))[0] for chunk_cache in caches()
    )
    assert token_ids.tolist() == encode(text)
    for n in range(len(text) + 1):
        assert count_deltas[: len(text[:n].encode())].sum() == len(encode(text[:n]))


def test_prefix_table_supports_token_budgets_and_truncation():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 40),
        "they're  internationalisation <|endoftext|>!",
    ]
    counts_df = count_tokens(documents(texts), budgets=[0, 5], keep_table=True)
    result_df = counts_df.withColumns(
        {"cut": truncate(5), "in_nine": tokens_in_prefix(9)}
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        prefix_counts = [
            len(encode((text or "")[:n])) for n in range(len(text or "") + 1)
        ]
        max_prefix_lengths = [
            max(n for n, count in enumerate(prefix_counts) if count <= budget)
            for budget in (0, 5)
        ]
        assert (row.prefix_tokens, row.n_tokens, row.chars_within) == (
            prefix_counts,
            prefix_counts[-1],
            max_prefix_lengths,
        )
        assert (row.cut, row.in_nine) == (
            text and text[: max_prefix_lengths[1]],
            prefix_counts[:10][-1],
        )


def test_handles_long_texts_duplicate_rows_and_conflicting_columns():
    texts = [generate_text(Random(1), 60_000), "x" * 200_000, " " * 50_000]
    docs = with_conflicting_columns(documents(texts))
    results = collect_sorted_by_id(count_tokens(docs.union(docs)).drop("text"))
    assert [row.n_tokens for row in results] == [
        len(encode(text)) for text in texts for _ in range(2)
    ]
    assert results[0].Record == results[0]["a.b"] == "extra"
    assert count_tokens(documents([])).collect() == []


def test_invalid_utf8_is_counted_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.range(1).selectExpr("CAST(X'61FF2062' AS string) AS text")
    assert count_tokens(corrupted_df).select("n_tokens").first()[0] == len(
        encode("a\ufffd b")
    )


def test_full_cache_does_not_affect_results(monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.tokenizer._CACHE_BYTES", 2000)
    small_cache = ChunkCache(ChunkEncoder(read_tokenizer()))
    for seed in range(5):
        text = generate_text(Random(seed), 100)
        assert small_cache.gather(pa.array([text]))[0].tolist() == encode(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_query_matches_tokenizer(spark):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            queries.read_corpus_table(spark, data_dir("sf0.001"))
        )
    ]
    actual = [
        tuple(row)[1:4]
        for row in collect_sorted_by_id(
            queries.token_counts(spark, data_dir("sf0.001"))
        )
    ]
    assert actual == [
        (len(text.encode()), len(encode(text)), len(encode(text)) > 512)
        for text in texts
    ]
