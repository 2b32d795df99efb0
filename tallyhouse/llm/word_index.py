"""Batch word lookups against a broadcast vocabulary, without rehashing the vocabulary for every batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import unpack_binary

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_WORD = 4
_N_PROBES = 3
_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordIndex:
    """A linear-probing hash table of distinct words. The few that exceed the probe limit go to an overflow list."""

    def __init__(self, words: pa.Array):
        self._words = words
        self._n_bits = (_SLOTS_PER_WORD * len(words) + 1).bit_length()
        self._table = np.full(2**self._n_bits + _N_PROBES, -1, np.int32)
        slots = self._slots(words)
        pending = np.arange(len(words))
        for probe in range(_N_PROBES):
            insertable = pending[self._table[slots[pending] + probe] < 0]
            self._table[slots[insertable] + probe] = insertable
            pending = pending[self._table[slots[pending] + probe] != pending]
        self._crowded = pending

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is absent."""
        slots = self._slots(words)
        pending = np.arange(len(words))
        indices = np.full(len(words), -1)
        for probe in range(_N_PROBES):
            candidates = self._table[slots[pending] + probe]
            occupied = np.flatnonzero(candidates >= 0)
            pending = pending[occupied]
            candidates = candidates[occupied]
            is_match = pc.equal(
                words.take(pending), self._words.take(candidates)
            ).to_numpy(zero_copy_only=False)
            indices[pending] = np.where(is_match, candidates, -1)
            pending = pending[~is_match]
        overflow_indices = pc.index_in(
            words.take(pending), self._words.take(self._crowded)
        )
        indices[pending] = np.append(self._crowded, -1)[
            overflow_indices.fill_null(-1).to_numpy()
        ]
        return indices

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Hash each word to a slot using its length and its first and last eight bytes."""
        data, offsets = unpack_binary(words)
        windows = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
        )
        starts, lengths = offsets[:-1], np.diff(offsets)
        hashes = lengths.astype(np.uint64)
        masks = _MASKS.take(lengths, mode="clip")
        for positions in (starts, np.maximum(starts, offsets[1:] - 8)):
            hashes = (
                hashes ^ hashes >> 32 ^ windows[positions] & masks
            ) * _HASH_MULTIPLIER
        return (hashes >> 64 - self._n_bits).astype(np.int64)
