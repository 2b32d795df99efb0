"""Exact token counts for every prefix of a text, computed with dynamic programming.

Truncating a text changes its last tokens, so a prefix's count can't be derived from the tokens of the full text.
However, a token sequence is a valid BPE encoding if and only if every adjacent pair is. The last token of a prefix is
therefore the unique token ending there that is compatible with the last token of the preceding prefix, and the count is
that prefix's count plus one. A single pass fills the table, so budget and truncation queries become lookups. No shuffle
is required.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.functions.names import column
from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    broadcast_lazy,
    records,
    unpack_binary,
)
from tallyhouse.llm.expressions import with_struct_fields
from tallyhouse.llm.tokenizer import ChunkCache, read_tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``chars_within``, the character length of the longest prefix within each token budget.

    With ``keep_table``, also add ``prefix_tokens``, where element n is the token count of the first n characters.
    Persist it for later use with ``tokens_in_prefix`` and ``truncate``. Counts use the byte-level BPE file
    ``tokenizer``. No special tokens are added, and any that appear in a text count as one token each.

    Null text is treated as empty and has 0 tokens. Texts of any length are counted in full, in linear time and memory.
    The output has one row per input row, including duplicates.
    """
    if any(budget < 0 for budget in budgets):
        raise ValueError("A token budget can't be negative")
    definition = read_tokenizer(tokenizer)

    def build_counter() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _count_batch_tokens,
            ChunkCache(partial(map, PrefixCounter(definition).steps)),
            budgets,
            keep_table,
        )

    schema = (
        "n_tokens bigint, chars_within array<bigint>"
        + ", prefix_tokens array<int>" * keep_table
    )
    return with_struct_fields(
        docs,
        map_texts("text", broadcast_lazy(docs.sparkSession, build_counter), schema),
    )


def tokens_in_prefix(
    n_chars: Column | int, table: Column | str = "prefix_tokens"
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if it is shorter."""
    return F.get(
        column(table), F.least(F.lit(n_chars), F.size(column(table)) - 1).cast("int")
    )


def truncate(
    budget: Column | int,
    text: Column | str = "text",
    table: Column | str = "prefix_tokens",
) -> Column:
    """Return the longest prefix with at most ``budget`` tokens. A shorter prefix that ends mid-word may have more."""
    valid_lengths = F.transform(
        column(table), lambda count, n_chars: F.when(count <= budget, n_chars)
    )
    return F.left(column(text), F.array_max(valid_lengths))


class PrefixCounter:
    """Computes prefix token counts for one chunk, which is pre-tokenized into pieces that BPE encodes independently."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._tokens = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._go_together = lru_cache(2**17)(self._stay_apart)

    def steps(self, chunk: bytes) -> bytes:
        """Return each byte's token count delta as packed int32. Cumulative sums are exact at character boundaries."""
        counts = [0]
        total = 0
        prev_piece = ""
        prev_base_count = 0
        for piece, symbols in self._pieces(chunk.decode()):
            offset, base_count = len(counts) - 1, total
            counts += (
                self._counts(symbols, base_count)
                if symbols
                else [base_count + 1] * len(piece.encode())
            )
            total = counts[-1]
            for n_chars in range(
                1, _unstable_prefix_length(piece, symbols, prev_piece) + 1
            ):
                prefix = piece[:n_chars]
                counts[offset + len(prefix.encode())] = prev_base_count + self._total(
                    prev_piece + prefix
                )
            prev_piece, prev_base_count = piece, base_count
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _counts(self, symbols: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each prefix of a piece, given as one symbol per byte."""
        last_tokens = [""]
        counts = [base_count]
        is_valid_pair = self._go_together
        for end_index, token in self._tokens.iter(symbols):
            if end_index + 1 == len(counts) and is_valid_pair(
                last_tokens[-len(token)], token
            ):
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
        return counts[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as exactly these tokens. ``left`` is empty at the start of a piece."""
        return [token.value for token in self._model.tokenize(left + right)] == (
            [left, right] if left else [right]
        )

    def _total(self, text: str) -> int:
        return sum(
            self._counts(symbols, 0)[-1] if symbols else 1
            for _, symbols in self._pieces(text)
        )

    def _pieces(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each pre-tokenized piece with its byte-level symbols, which are empty for special tokens."""
        for i, segment in enumerate(self._specials.split(text)):
            if i % 2:
                yield segment, ""
            else:
                for symbols, (start, stop) in self._split(segment):
                    yield segment[start:stop], symbols


def _unstable_prefix_length(piece: str, symbols: str, prev_piece: str) -> int:
    """Return the number of leading characters of a piece within which truncation changes the pre-tokenization.

    This happens inside a special token or a contraction such as 're, and at the last character of a whitespace run.
    """
    if not symbols or (len(piece) == 3 and piece[0] == "'"):
        return len(piece) - 1
    return int(prev_piece.isspace() and piece[0].isspace())


def _count_batch_tokens(
    cache: ChunkCache, budgets: Sequence[int], keep_table: bool, texts: pa.Array
) -> pa.Array:
    deltas, offsets = cache.gather(texts)
    is_char_boundary = np.append(unpack_binary(texts)[0] & 0xC0 != 0x80, True)
    prefix_sums = lengths_to_offsets(deltas)
    tables = [
        prefix_sums[a : b + 1][is_char_boundary[a : b + 1]] - prefix_sums[a]
        for a, b in pairwise(offsets.tolist())
    ]
    max_lengths = [
        np.flatnonzero(table <= budget)[-1] for table in tables for budget in budgets
    ]
    result_cols = {
        "n_tokens": np.array([table[-1] for table in tables]),
        "chars_within": to_list_array(
            np.array(max_lengths, np.int64), np.arange(len(tables) + 1) * len(budgets)
        ),
    }
    if keep_table:
        result_cols["prefix_tokens"] = to_list_array(
            np.concatenate(tables).astype(np.int32),
            lengths_to_offsets(list(map(len, tables))),
        )
    return records(**result_cols)
