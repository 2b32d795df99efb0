"""Feature extraction for the text classifiers: tokenization into single-script words, and hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    dictionary_encode_words,
    pack_binary,
    find_run_starts,
    unpack_binary,
)

# Inclusive code point ranges of each script. Han and kana are combined because Japanese mixes them within a word.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han and kana": [
        (0x3005, 0x30FF),
        (0x3400, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}

# Script id 0 is reserved for non-word characters, and 1 for letters of unlisted scripts.
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_LETTER_CODE_POINT_LIMIT = 0x40000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Alphabet:
    """Lookup tables indexed by code point: a letter flag, and the script id of letters and combining marks."""

    def __init__(self) -> None:
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in range(_LETTER_CODE_POINT_LIMIT)
            ]
        )
        self.is_letter = categories == "L"
        self.script = np.ones(len(categories), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        self.script[~self.is_letter & (categories != "M")] = 0

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Tokenize texts into lowercased UTF-32 words, and return each word's character offset within its text."""
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        code_points = np.frombuffer(
            " ".join([*pc.utf8_lower(texts).to_pylist(), ""]).encode("utf-32-le"),
            np.uint32,
        )
        scripts = self.script.take(code_points, mode="clip")
        run_starts = find_run_starts(scripts)
        word_runs = np.flatnonzero(scripts[run_starts])
        word_starts = run_starts[word_runs]
        packed_words = pack_binary(
            code_points[scripts > 0],
            lengths_to_offsets(run_starts[word_runs + 1] - word_starts),
        )
        words = dictionary_encode_words(
            packed_words, np.searchsorted(word_starts, text_starts)
        )
        return words, word_starts - text_starts[words.owners()]

    def describe(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the script id and letter count of each word."""
        code_points, offsets = unpack_binary(words, np.uint32)
        return self.script[code_points[offsets[:-1]]], np.diff(
            lengths_to_offsets(self.is_letter[code_points])[offsets]
        )


def hashed_ngrams(
    words: pa.Array, orders: Sequence[int], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash of every character n-gram, one order at a time.

    Word boundaries count as characters. A word that is still too short yields a single lower-order n-gram.
    """
    code_points, offsets = unpack_binary(words, np.uint32)
    padded = np.concatenate(
        [np.insert(code_points, offsets[:-1], 1), np.ones(max(orders), np.uint32)]
    )
    word_ids = np.repeat(np.arange(len(words)), np.diff(offsets) + 1)
    n_remaining = offsets[word_ids + 1] + word_ids + 2 - np.arange(len(word_ids))
    hashes = np.zeros(len(word_ids), np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (
            hashes + (hashes >> 29) + padded[order - 1 :][: len(word_ids)]
        ) * _GOLDEN_RATIO
        if order in orders or 2 < order < min(orders):
            is_valid = (
                n_remaining >= order
                if order in orders
                else (n_remaining == order) & (padded[: len(word_ids)] == 1)
            )
            yield word_ids[is_valid], (hashes[is_valid] >> (64 - hash_bits)).astype(
                np.intp
            )
