"""Parity sketches of shingle sets, computed on the executors for the Jaccard similarity join.

Each shingle is hashed to one cell of a sketch and XORed into it. Shingles that two sets share cancel out, so the
Hamming distance between their sketches (the number of differing cells) is a lower bound on the size of their symmetric
difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    records,
    find_run_starts,
    split_words,
    unpack_binary,
)

SKETCH_SCHEMA = "n_shingles bigint, shingles binary, sketches array<struct<band int, slack int, cells array<bigint>>>"
EDGE_SCHEMA = "source bigint, target bigint, similarity double"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of ``width``-word shingles whose Jaccard similarity is at least ``threshold``."""

    width: int
    threshold: Fraction

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted 64-bit shingle hashes and a sketch for each of its size bands."""
        sets = list(self._shingle_sets(texts))
        bands_by_size = {size: self._bands(size) for size in set(map(len, sets))}
        sketches = [
            (band, slack, _compute_sketch_cells(s, band, slack, n))
            for s in sets
            for band, slack, n in bands_by_size[len(s)]
        ]
        cells = [sketch_cells for _, _, sketch_cells in sketches]
        flat_sketches = records(
            band=np.array([band for band, _, _ in sketches], np.int32),
            slack=np.array([slack for _, slack, _ in sketches], np.int32),
            cells=to_list_array(
                np.concatenate([sets[0][:0], *cells]).view(np.int64),
                lengths_to_offsets(list(map(len, cells))),
            ),
        )
        sizes = np.array(list(map(len, sets)))
        return records(
            n_shingles=sizes,
            shingles=pack_binary(np.concatenate(sets), lengths_to_offsets(sizes)).cast(
                pa.binary()
            ),
            sketches=to_list_array(
                flat_sketches,
                lengths_to_offsets([len(bands_by_size[len(s)]) for s in sets]),
            ),
        )

    def census_sketch(self, texts: pa.Array) -> pa.Array:
        """Return a reduced ``sketch`` for finding cells unique to one text: no shingles, and each cell at most twice.

        Cells are truncated to 48 bits, which is safe because a collision can only make a unique cell appear shared.
        """
        n_shingles, shingles, sketches = self.sketch(texts).flatten()
        band, slack, cells = sketches.values.flatten()
        values = cells.values.to_numpy() & (2**48 - 1)
        order = np.argsort(values)
        keep_mask = np.ones(len(values), bool)
        keep_mask[order[2:]] = values[order[2:]] != values[order[:-2]]
        filtered_cells = to_list_array(
            values[keep_mask], lengths_to_offsets(keep_mask)[cells.offsets.to_numpy()]
        )
        sketches = to_list_array(
            records(band=band, slack=slack, cells=filtered_cells),
            sketches.offsets.to_numpy(),
        )
        return records(
            n_shingles=n_shingles,
            shingles=pa.nulls(len(texts), shingles.type),
            sketches=sketches,
        )

    def all_links(self, tile: pa.Table) -> pa.Table:
        """Return an edge, keyed by ``doc_id``, for every pair of sets in a tile that meets the threshold."""
        sets = _Tile(tile, self.threshold)
        ids = tile["doc_id"].to_pylist()
        scored = (
            (a, b, sets.similarity(a, b))
            for a, others in sets.pairings()
            for b in sets.candidates(a, others)
        )
        return _to_edge_table(
            [
                (ids[a], ids[b], float(score))
                for a, b, score in scored
                if score >= self.threshold
            ]
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Map each ``label`` in a tile to the minimum of its connected component, skipping already connected pairs."""
        sets = _Tile(tile, self.threshold)
        initial = tile["label"].to_numpy()
        labels = initial.copy()
        for a, others in sets.pairings():
            for b in sets.candidates(a, others[labels[others] != labels[a]]):
                if labels[a] != labels[b] and sets.similarity(a, b) >= self.threshold:
                    labels[labels == max(labels[a], labels[b])] = min(
                        labels[a], labels[b]
                    )
        return _to_edge_table(
            [
                (old, new, None)
                for old, new in set(zip(initial.tolist(), labels.tolist()))
                if old != new
            ]
        )

    def _shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.index]
        factors = np.array(
            [xxh3_64_intdigest(b"", position) | 1 for position in range(self.width)],
            np.uint64,
        )
        for start, stop in pairwise(words.bounds.tolist()):
            doc_hashes = hashes[start:stop]
            shingles = (
                np.sort(np.correlate(doc_hashes, factors[: len(doc_hashes)]))
                if len(doc_hashes)
                else doc_hashes
            )
            yield shingles[find_run_starts(shingles)]

    def _bands(self, size: int) -> list[tuple[int, int, int]]:
        """Return ``(band, slack, n_cells)`` for each size band of a set with ``size`` shingles.

        Band b covers sizes in (2^(b-1), 2^b]. A pair is compared in the band of its smaller set, so a set belongs to
        every band from that of its smallest possible match to its own. The slack is the maximum number of shingles by
        which a match can differ.
        """
        if not size:
            return []
        slack_ratio = (1 - self.threshold) / self.threshold
        bands = range(
            (ceil(self.threshold * size) - 1).bit_length(), (size - 1).bit_length() + 1
        )
        return [
            (
                b,
                floor(slack_ratio * min(size, 2**b)),
                32 + ceil(slack_ratio * 2**b * 3 / 2),
            )
            for b in bands
        ]


def _compute_sketch_cells(
    shingles: np.ndarray, band: int, slack: int, n_cells: int
) -> np.ndarray:
    """Return a sketch's non-empty 64-bit cells. A cell's value implies its position, so it is a sufficient join key.

    Sets with at most ``slack`` non-empty cells could match without sharing a cell, so they all get a sentinel cell.
    """
    cells = np.bitwise_xor.reduceat(
        shingles, find_run_starts((shingles >> 32) * np.uint64(n_cells) >> 32)
    )
    return (
        cells if len(cells) > slack else np.append(cells, np.uint64(0))
    ) + np.uint64(band)


class _Tile:
    """A bounded group of shingle sets, with one-bit-per-cell sketches that prune most pairs before exact comparison."""

    def __init__(self, tile: pa.Table, threshold: Fraction):
        self._shingles, self._bounds = unpack_binary(
            tile["shingles"].combine_chunks(), np.uint64
        )
        self._sizes = np.diff(self._bounds)
        self._is_guest = tile["is_guest"].to_numpy()
        self._differing_share = float((1 - threshold) / (1 + threshold))
        n_bits = 2 ** max(int(4 * self._sizes.max()).bit_length(), 6)
        bits = np.zeros((len(tile), n_bits), np.uint8)
        bit_indices = (self._shingles >> 8) & np.uint64(n_bits - 1)
        np.add.at(
            bits.reshape(-1),
            np.repeat(np.arange(len(tile)) * n_bits, self._sizes)
            + bit_indices.astype(int),
            1,
        )
        self._sketches = np.packbits(bits & 1, axis=1).view(np.uint64)

    def pairings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each left-side set with the right side (``is_guest``), or with all later sets if that side is empty."""
        left = np.flatnonzero(~self._is_guest)
        right = np.flatnonzero(self._is_guest)
        for position, left_index in enumerate(left.tolist()):
            yield left_index, right if len(right) else left[position + 1 :]

    def candidates(self, a: int, others: np.ndarray) -> list[int]:
        """Return the sets in ``others`` within the Hamming distance bound for a match with ``a``, nearest first."""
        distances = np.bitwise_count(self._sketches[others] ^ self._sketches[a]).sum(
            axis=1
        )
        is_candidate = (
            distances
            <= self._differing_share * (self._sizes[others] + self._sizes[a]) + 1e-6
        )
        return others[is_candidate][np.argsort(distances[is_candidate])].tolist()

    def similarity(self, a: int, b: int) -> Fraction:
        """Return the exact Jaccard similarity of two sets."""
        first, second = (
            self._shingles[self._bounds[i] : self._bounds[i + 1]] for i in (a, b)
        )
        n_shared = len(np.intersect1d(first, second, assume_unique=True))
        return Fraction(n_shared, len(first) + len(second) - n_shared)


def _to_edge_table(rows: list[tuple[int, int, float | None]]) -> pa.Table:
    schema = pa.schema(
        {"source": pa.int64(), "target": pa.int64(), "similarity": pa.float64()}
    )
    return pa.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
