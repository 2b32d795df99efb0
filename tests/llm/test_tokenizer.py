"""Test that ChunkEncoder returns the same token IDs as the tokenizer, regardless of how chunks are batched."""

from __future__ import annotations

import json

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm import tokenizer
from tallyhouse.llm.tokenizer import ChunkEncoder, read_tokenizer

# Synthetic test data.
PLAIN_CHUNKS = [" the", " Voten", " déjà", " λόγος", " слово", " a", " b"]
EDGE_CASE_CHUNKS = [
    "start",
    " it's",
    "  two",
    "\n",
    " 12",
    " a×b",
    " <|endoftext|>",
    " 語",
    " end\n",
    " \xa0",
]


def assert_ids_match_tokenizer(tokenizer_json: str, chunks: list[str]) -> None:
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    actual = ChunkEncoder(tokenizer_json)([chunk.encode() for chunk in chunks])
    expected = [
        reference_tokenizer.encode(chunk, add_special_tokens=False).ids
        for chunk in chunks
    ]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_plain_words_are_batched_into_fewer_tokenizer_inputs(monkeypatch):
    input_counts = []
    original_encode = tokenizer._encode
    monkeypatch.setattr(
        tokenizer,
        "_encode",
        lambda encoder, words: input_counts.append(len(words))
        or original_encode(encoder, words),
    )
    assert_ids_match_tokenizer(
        read_tokenizer(), PLAIN_CHUNKS * 20 + EDGE_CASE_CHUNKS + PLAIN_CHUNKS * 20
    )
    assert sum(input_counts) < 30


def test_words_are_encoded_separately_if_a_token_could_span_them():
    config = json.loads(read_tokenizer()) | {"added_tokens": []}
    config["model"] |= {
        "vocab": {"a": 0, "b": 1, "Ġ": 2, "aĠ": 3},
        "merges": [["a", "Ġ"]],
    }
    assert_ids_match_tokenizer(json.dumps(config), [" a", " b"])


def test_handles_empty_input_and_input_without_plain_words():
    assert_ids_match_tokenizer(read_tokenizer(), [])
    assert_ids_match_tokenizer(read_tokenizer(), EDGE_CASE_CHUNKS)
