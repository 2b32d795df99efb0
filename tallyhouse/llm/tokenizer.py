"""Byte-level BPE tokenization that encodes each distinct text chunk once per worker.

A chunk is a word with its leading whitespace, or the punctuation after it. These tokenizers never merge across chunk
boundaries, so the tokens of a text, or of any prefix of it, are the concatenated tokens of its chunks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_words,
    pack_binary,
    unpack_binary,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Non-ASCII Unicode whitespace code points. A word never ends in one of these.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_PUNCTUATION = ",.!?"
_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 130

# A space followed by Latin, Greek or Cyrillic letters: a single pre-token in every Unicode version.
_PLAIN_WORD_PATTERN = (
    "^ [A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f\u03a3-\u03ce\u0400-\u0481]+$"
)
_WORDS_PER_RUN = 16
# Represents a space in a byte-level vocabulary.
_SPACE_SYMBOL = "\u0120"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON file as text. Defaults to ``DEFAULT_TOKENIZER_FILE`` in ``TOKENIZER_DIR``.

    Raises ``ValueError`` unless the tokenizer is a plain byte-level BPE, the only kind that is safe to apply per chunk.
    """
    definition = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
        *(
            char.isspace() or char in _PUNCTUATION
            for token in config["added_tokens"]
            for char in token["content"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            f"{path or DEFAULT_TOKENIZER_FILE} is not a plain byte-level BPE tokenizer"
        )
    return definition


class ChunkCache:
    """Maps each chunk of a text to 32-bit integers with ``compute``, memoizing the results in a size-bounded cache.

    ``inseparable`` is a 256 x 256 lookup table of the byte pairs that a chunk boundary must not split.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable[bytes]],
        inseparable: np.ndarray | None = None,
        max_bytes: int | None = None,
    ):
        self._compute = compute
        self._inseparable = inseparable
        self._max_bytes = max_bytes or _CACHE_BYTES
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def gather(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all chunks concatenated in order, and per-text offsets."""
        data, text_offsets = unpack_binary(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets, self._inseparable)
        chunks = dictionary_encode_words(
            pack_binary(data, chunk_offsets),
            np.searchsorted(chunk_offsets, text_offsets),
        )
        distinct = chunks.distinct.to_numpy(zero_copy_only=False).tolist()
        values, offsets = unpack_binary(
            pa.array(self._look_up(distinct), pa.large_binary()).take(chunks.index),
            "<i4",
        )
        return values, offsets[chunks.bounds]

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        while self._size > self._max_bytes:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            self._known = dict(islice(self._known.items(), len(self._known) * 3 // 4))
            self._size = _estimate_cache_bytes(self._known)
        results = list(map(self._known.get, chunks))
        miss_indices = [index for index, values in enumerate(results) if values is None]
        missing = [chunks[index] for index in miss_indices]
        computed = dict(zip(missing, self._compute(missing), strict=True))
        self._known.update(computed)
        self._size += _estimate_cache_bytes(computed)
        for index, values in zip(miss_indices, computed.values(), strict=True):
            results[index] = values
        return results


class ChunkEncoder:
    """Encodes chunks as token ids without adding special tokens.

    Per-input setup and regex matching take much of the tokenizer's time. Plain words skip the regex and are encoded
    in concatenated runs, unless a token could span two words or an added token could occur inside one.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        spans_words = any(
            _SPACE_SYMBOL in token.lstrip(_SPACE_SYMBOL)
            and _crosses_word_boundary(token)
            for token in vocabulary
        )
        self._takes_runs = not spans_words and not any(
            special.content.isalpha() for special in added_tokens.values()
        )
        sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
        for token_id, special in added_tokens.items():
            sizes[token_id] = len(special.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        words = pa.array(chunks, pa.large_binary()).cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._takes_runs
        )
        order = np.argsort(~is_plain, kind="stable")
        n_plain = np.count_nonzero(is_plain)
        data, byte_offsets = unpack_binary(words.take(order))
        runs = pack_binary(
            data, byte_offsets[[*range(0, n_plain, _WORDS_PER_RUN), n_plain]]
        ).cast(pa.large_string())
        ids = np.append(
            _encode(self._unsplit, runs),
            _encode(self._tokenizer, words.take(order[n_plain:])),
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return (
            pack_binary(ids, token_offsets)
            .take(np.argsort(order))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


def _encode(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    texts = words.to_numpy(zero_copy_only=False).tolist()
    ids = [np.empty(0, "<u4")]
    for start in range(0, len(texts), 64):
        batch = texts[start : start + 64]
        (encoding,) = tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4"))
    return np.concatenate(ids)


def _crosses_word_boundary(token: str) -> bool:
    """Return whether a token contains a space after a non-whitespace character, even a partial one."""
    return bool(re.search(r"\S ", decoders.ByteLevel().decode([token])))


def _estimate_cache_bytes(entries: dict[bytes, bytes]) -> int:
    return (
        sum(map(len, entries))
        + sum(map(len, entries.values()))
        + _BYTES_PER_ENTRY * len(entries)
    )


def _find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, inseparable: np.ndarray | None
) -> np.ndarray:
    """Find UTF-8 chunk offsets: text boundaries, and word ends at ASCII whitespace or at punctuation after a-z."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    ambiguous = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    last_three = sum(
        data[np.maximum(ambiguous - lag, 0)].astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    utf8_spaces = [int.from_bytes(chr(space).encode()) for space in UNICODE_SPACES]
    is_boundary[
        ambiguous[
            np.isin(last_three, utf8_spaces) | np.isin(last_three & 0xFFFF, utf8_spaces)
        ]
    ] = False
    before_punct = np.flatnonzero(
        np.logical_or.reduce([data[1:] == byte for byte in _PUNCTUATION.encode()])
    )
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    if inseparable is not None:
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates[inseparable[data[candidates - 1], data[candidates]]]] = (
            False
        )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
