"""Test token alignment against a reference that encodes whole texts with both libraries and compares byte ranges."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.alignment import DEFAULT_TOKENIZER_FILES, align_tokenizers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import to_multiset, data_dir, make_df

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_TOKENIZER_FILES
]
TEXT_FRAGMENTS = [*" \n\r\t;.,'aé漢😀1\xa0", "  ", "'s", "The", "<s>", "<0x41>"]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=TOKENIZER_PATHS[1])


def aligned(text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    tokenizer_a, tokenizer_b = tokenizers()
    b_ids = tokenizer_b.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], []
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    a_ids = encoding.ids
    a_offsets, b_offsets = (
        list(accumulate(map(len, side), initial=0))
        for side in (encoding.tokens, b_bytes)
    )

    def get_overlapping_ids(
        ids: list[int], offsets: list[int], start: int, end: int
    ) -> list[int]:
        return ids[bisect_right(offsets, start) - 1 : bisect_left(offsets, end)]

    groups = [
        "|".join(
            ",".join(map(str, get_overlapping_ids(*side, *span)))
            for side in ((a_ids, a_offsets), (b_ids, b_offsets))
        )
        for span in pairwise(sorted({*a_offsets} & {*b_offsets}))
    ]
    links = [
        (a_id, b_id)
        for a_id, span in zip(a_ids, pairwise(a_offsets))
        for b_id in get_overlapping_ids(b_ids, b_offsets, *span)
    ]
    return len(a_ids), len(b_ids), groups, links


def expected(texts: list[str | None]) -> tuple[list[tuple], list[tuple]]:
    alignments = list(map(aligned, texts))
    max_counts = defaultdict(int)
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    is_best = {pair: count == max_counts[pair[0]] for pair, count in counts.items()}
    metrics = [
        (
            n_a,
            n_b,
            len(groups),
            len(links),
            sum(map(is_best.get, links)),
            sum(map(counts.get, links)),
            ";".join(groups),
        )
        for n_a, n_b, groups, links in alignments
    ]
    return metrics, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


@pytest.mark.parametrize("n_broadcast", [0, 40, 500_000])
def test_metrics_and_pair_counts_match_reference(n_broadcast):
    rng = Random(n_broadcast)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "fine until ▁",
        "<|endoftext|> <unk></s>",
        "x" * 3000,
        generate_text(rng, 120_000),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(400)
    ]
    texts += [generate_text(rng, 30)] * 200 + EDGE_CASE_TEXTS
    result = align_tokenizers(
        with_conflicting_columns(documents(texts)).selectExpr("*", "0 AS key"),
        n_broadcast=n_broadcast,
    )
    metrics, pairs = expected(texts)
    assert [tuple(row)[1:] for row in collect_sorted_by_id(result.documents)] == metrics
    assert to_multiset(result.pairs) == to_multiset(pairs)


def test_counts_rows_with_duplicate_or_null_ids():
    docs = make_df("doc_id bigint, text string", [(1, "so"), (1, "so"), (None, "so")])
    assert to_multiset(
        align_tokenizers(docs).documents.select("doc_id", "count_sum")
    ) == to_multiset([(1, 3), (1, 3), (None, 3)])


def test_handles_texts_without_tokens_and_empty_input(spark):
    undecodable = spark.sql("SELECT 3L AS doc_id, CAST(X'61FF' AS string) AS text")
    result = align_tokenizers(documents([None, "", "▁"]).union(undecodable))
    assert (
        to_multiset(result.documents)
        == to_multiset((n, 0, 0, 0, 0, 0, 0, "") for n in range(4))
        and result.pairs.isEmpty()
    )
    assert align_tokenizers(documents([])).documents.collect() == []


def test_swapping_tokenizers_mirrors_groups():
    (row,) = align_tokenizers(
        documents(["Unbelievable 2024"]), *TOKENIZER_PATHS[::-1]
    ).documents.collect()
    assert [
        "|".join(group.split("|")[::-1]) for group in row.groups.split(";")
    ] == aligned("Unbelievable 2024")[2]


def test_query_returns_group_checksums(spark):
    input_dir = data_dir("sf0.001")
    metrics, _ = expected(
        pq.read_table(f"{input_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_rows = [
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in metrics
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(queries.tokenizer_alignment(spark, input_dir))
    ] == expected_rows
