"""Bigram counts stored as adjacency lists of unit ids, and their aggregation by class.

Unit ids are assigned in descending order of frequency. Each row holds neighbours of one ``unit``, and high-frequency
units are split across several rows. Neighbours with an id below ``n_shared`` are packed into ``after`` and ``before``,
with their counts in ``n_after`` and ``n_before``. Their classes come from a broadcast lookup of at most ``n_shared``
entries. The remaining neighbours are stored in ``rest`` and get their classes from a join. Each of those is encoded as
twice its id, plus 1 if it precedes the unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    pack_binary,
    records,
    find_run_starts,
    unpack_binary,
    rebatch_by_key,
)
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.operators.skew import TILES_PER_TASK

# Approximate number of tokens that a task counts at a time.
RUN_TOKENS = 2**20

# Number of units processed per chunk, sized to fit in the CPU cache.
CHUNK_UNITS = 512

# Rows are shuffled and aggregated in blocks, each covering at most roughly this many tokens.
BLOCK_TOKENS = 2**18

_PARTIAL_COUNT_SCHEMA = (
    "block int, lines binary, lengths binary, others binary, counts binary"
)
_PACKED_SCHEMA = (
    "unit int, after binary, n_after binary, before binary, n_before binary"
)
_ROW_SCHEMA = f"{_PACKED_SCHEMA}, rest array<struct<other: bigint, n: bigint>>"
_SIDES = ("after", "before")
_SLOT_BITS = 16
_LINE_BITS = 31


def count_neighbours(
    df: DataFrame,
    tokens_of: Callable[[pa.RecordBatch], np.ndarray],
    n_rows: np.ndarray,
    n_shared: int,
    n_tokens: int = 0,
) -> DataFrame:
    """Count all bigrams. ``tokens_of`` returns the unit ids of a batch's texts, each text terminated by unit 0.

    ``n_rows`` gives the number of output rows for each leading unit id. All other units get one row. ``n_tokens`` is an
    estimate of the total token count that keeps blocks small even with few tasks. It does not affect the result.
    """
    first_lines = lengths_to_offsets(n_rows)
    n_partitions = get_shuffle_partitions(df)
    block_bits = max(
        TILES_PER_TASK * n_partitions, n_tokens // BLOCK_TOKENS
    ).bit_length()
    partial_counts = df.mapInArrow(
        partial(_pieces, tokens_of, first_lines, block_bits), _PARTIAL_COUNT_SCHEMA
    )
    shuffled = partial_counts.repartition(n_partitions, "block").sortWithinPartitions(
        "block"
    )
    return shuffled.mapInArrow(
        partial(_merge_partial_counts, first_lines, n_shared), _ROW_SCHEMA
    )


class NeighbourTable:
    """Materialized output of ``count_neighbours``. Methods take a DataFrame mapping each ``unit`` to its ``class``."""

    def __init__(self, table: DataFrame, n_shared: int):
        self._packed = table.drop("rest")
        self._n_shared = n_shared
        rest = table.select("unit", F.inline("rest"))
        self._rest = rest.limit(0) if rest.isEmpty() else rest

    def class_bigrams(self, classes: DataFrame, n_classes: int) -> np.ndarray:
        """Return the matrix of class bigram counts, indexed by first class and then second class."""
        cls = F.col("class")
        other_cls = F.col("other_class")
        key = F.when(F.col("is_before"), other_cls * n_classes + cls).otherwise(
            cls * n_classes + other_cls
        )
        # If only a bigram's first unit is outside the broadcast lookup, count it from the second unit's row.
        is_counted = f"if(unit < {self._n_shared}, is_rare OR NOT is_before, is_rare AND NOT is_before)"
        rest = self._rest_by_class(classes).where(is_counted)
        matrix = np.zeros((n_classes, n_classes))
        forward = self._packed.select("unit", "after", "n_after")
        with self._scan(
            forward,
            classes,
            partial(_count_class_bigrams, n_classes),
            "key int, n bigint",
        ) as counts:
            sums = (
                counts.union(rest.join(classes, "unit").select(key, "n"))
                .groupBy("key")
                .agg(F.sum("n").alias("n"))
            )
            for batch in sums.toArrow().to_batches():
                matrix.put(batch["key"].to_numpy(), batch["n"].to_numpy())
        return matrix

    @contextmanager
    def profiles(self, classes: DataFrame, n_classes: int) -> Iterator[DataFrame]:
        """Yield the input for ``read_profiles``, partitioned and sorted by unit. Only valid inside the context."""
        slots = F.array(
            F.expr(f"other_class + {n_classes} * INT(is_before)"),
            F.when(F.col("is_loop"), 2 * n_classes),
        )
        entry = F.unhex(
            F.lpad(F.hex(F.shiftleft("n", _SLOT_BITS) + F.col("slot")), 16, "0")
        )
        rest = (
            self._rest_by_class(classes)
            .withColumn("slot", F.explode(F.array_compact(slots)))
            .select("unit", entry)
        )
        with self._scan(
            self._packed,
            classes,
            partial(_aggregate_by_class, n_classes),
            "unit int, profile binary",
        ) as sums:
            combined = sums.union(rest).unionByName(classes, allowMissingColumns=True)
            yield combined.repartition(
                get_shuffle_partitions(combined), "unit"
            ).sortWithinPartitions("unit")

    def _rest_by_class(self, classes: DataFrame) -> DataFrame:
        joined = self._rest.withColumn("at", F.shiftright("other", 1)).join(
            classes.toDF("at", "other_class"), "at"
        )
        flags = (
            "other % 2 = 1 AS is_before",
            "other = 2L * unit AS is_loop",
            f"at >= {self._n_shared} AS is_rare",
        )
        return joined.groupBy("unit", "other_class", *map(F.expr, flags)).agg(
            F.sum("n").alias("n")
        )

    @contextmanager
    def _scan(
        self, packed: DataFrame, classes: DataFrame, map_func: Callable, schema: str
    ) -> Iterator[DataFrame]:
        class_lookup = classes.sparkSession.sparkContext.broadcast(
            collect_first_classes(classes, self._n_shared)
        )
        try:
            yield packed.mapInArrow(
                lambda batches: map_func(class_lookup.value, batches), schema
            )
        finally:
            class_lookup.destroy()


def collect_first_classes(classes: DataFrame, n_units: int) -> np.ndarray:
    """Collect the classes of unit ids below ``n_units`` into a lookup array that ends at the highest id found."""
    collected = (
        classes.where(F.col("unit") < n_units)
        .select("unit", F.col("class").cast("smallint"))
        .toArrow()
    )
    units, class_ids = (column.to_numpy() for column in collected.columns)
    lookup = np.zeros(units.max(initial=0) + 1, class_ids.dtype)
    lookup[units] = class_ids
    return lookup


def read_profiles(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of units, their classes, successor and predecessor counts by class, and self-loop counts."""
    width = 2 * n_classes + 1
    for batch in rebatch_by_key(batches, "unit"):
        starts = find_run_starts(units := batch["unit"].to_numpy())
        unit_classes = np.maximum.reduceat(
            batch["class"].fill_null(0).to_numpy(), starts
        )
        entries, bounds = unpack_binary(batch["profile"].fill_null(b""), ">i8")
        for chunk, span, lengths in _chunks(bounds[np.append(starts, len(batch))]):
            sums = _sum_by_slot(
                lengths,
                entries[span] & 2**_SLOT_BITS - 1,
                entries[span] >> _SLOT_BITS,
                width,
            )
            yield units[starts[chunk]], unit_classes[chunk], sums[:, :n_classes], sums[
                :, n_classes:-1
            ], sums[:, -1]


def _pieces(
    tokens_of: Callable[[pa.RecordBatch], np.ndarray],
    first_lines: np.ndarray,
    block_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial bigram counts for each run of tokens, keyed by line (the index of their output row).

    A run contributes only a few counts to most lines, so lines with the same low bits are shuffled as one ``block``.
    """
    n_lines = np.append(np.diff(first_lines), 1)
    line_offsets = first_lines - np.arange(len(first_lines))
    n_lines = n_lines.astype(np.uint32)
    line_offsets = line_offsets.astype(np.uint32)
    for batch in batches:
        tokens = np.insert(tokens_of(batch), 0, 0)
        for start in range(0, len(tokens) - 1, RUN_TOKENS):
            run = tokens[start : start + RUN_TOKENS + 1].astype(np.uint32)
            lines = run + line_offsets.take(run, mode="clip")
            n_salts = n_lines.take(run, mode="clip")
            lines = np.append(
                lines[:-1] + run[1:] % n_salts[:-1], lines[1:] + run[:-1] % n_salts[1:]
            )
            keys = _rotate_bits(lines, block_bits).astype(np.int64) << 32 | np.append(
                2 * run[1:], 2 * run[:-1] + 1
            )
            keys, counts = np.unique(keys, return_counts=True)
            lines = np.uint32(keys >> 32)
            bounds = np.append(find_run_starts(lines), len(keys))
            lines = lines[bounds[:-1]]
            blocks = np.int32(lines >> _LINE_BITS - block_bits)
            block_bounds = np.append(find_run_starts(blocks), len(blocks))
            yield pa.record_batch(
                {
                    "block": blocks[block_bounds[:-1]],
                    "lines": pack_binary(
                        _rotate_bits(lines, _LINE_BITS - block_bits), block_bounds
                    ),
                    "lengths": pack_binary(
                        np.diff(bounds).astype(np.uint32), block_bounds
                    ),
                    "others": pack_binary(keys.astype(np.uint32), bounds[block_bounds]),
                    "counts": pack_binary(
                        counts.astype(np.uint32), bounds[block_bounds]
                    ),
                }
            )


def _rotate_bits(lines: np.ndarray, n_bits: int) -> np.ndarray:
    """Rotate each line index right by ``n_bits``, within a width of ``_LINE_BITS``."""
    return (lines & 2**n_bits - 1) << _LINE_BITS - n_bits | lines >> n_bits


def _merge_partial_counts(
    first_lines: np.ndarray, n_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        lines, lengths, neighbours, counts = (
            unpack_binary(packed, np.uint32)[0] for packed in batch.columns[1:]
        )
        keys = np.repeat(lines.astype(np.int64) << 32, lengths) | neighbours
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
        bounds = np.append(find_run_starts(keys >> 32), len(keys))
        lines = keys[bounds[:-1]] >> 32
        neighbours = keys.astype(np.uint32)
        is_rest = (neighbours >> 1 >= n_shared) | (counts >= 2**32)
        units = (
            np.searchsorted(first_lines, lines, "right")
            - 1
            + np.maximum(lines - first_lines[-1], 0)
        )
        columns = {"unit": np.int32(units)}
        for is_before, side in enumerate(_SIDES):
            idx = np.flatnonzero(~is_rest & (neighbours & 1 == is_before))
            offsets = np.searchsorted(idx, bounds)
            columns |= {
                side: pack_binary(neighbours[idx] >> 1, offsets),
                f"n_{side}": pack_binary(counts[idx].astype(np.uint32), offsets),
            }
        idx = np.flatnonzero(is_rest)
        rest = records(other=neighbours[idx].astype(np.int64), n=counts[idx])
        yield pa.record_batch(
            {**columns, "rest": to_list_array(rest, np.searchsorted(idx, bounds))}
        )


def _count_class_bigrams(
    n_classes: int, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Counts for units outside the broadcast lookup go into an extra last row, which is discarded.
    sums = np.zeros((n_classes + 1) * n_classes, np.int64)
    for batch in batches:
        for units, lengths, neighbours, counts in _entries(batch, "after"):
            row_idx = np.where(
                units < len(classes),
                classes.take(units, mode="clip").astype(np.int64),
                n_classes,
            )
            np.add.at(
                sums,
                np.repeat(row_idx * n_classes, lengths) + classes.take(neighbours),
                counts.astype(np.int64),
            )
    keys = np.flatnonzero(sums[:-n_classes] > 0)
    yield from pa.table({"key": keys.astype(np.int32), "n": sums[keys]}).to_batches(
        2**16
    )


def _aggregate_by_class(
    n_classes: int, classes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each row's counts into slots: one per successor class, one per predecessor class, and one for self-loops."""
    width = 2 * n_classes + 1
    for batch in batches:
        for after, before in zip(*[_entries(batch, side) for side in _SIDES]):
            side_sums = [
                _sum_by_slot(sizes, classes.take(ids), n, n_classes)
                for _, sizes, ids, n in (after, before)
            ]
            units, lengths, neighbours, counts = after
            loops = np.flatnonzero(
                neighbours == np.repeat(units.astype(np.uint32), lengths)
            )
            n_loops = np.bincount(
                np.searchsorted(np.cumsum(lengths), loops, "right"),
                counts[loops],
                len(units),
            )
            sums = np.column_stack([*side_sums, n_loops]).ravel()
            nonzero = np.flatnonzero(sums > 0)
            entries = (
                sums[nonzero].astype(np.int64) << _SLOT_BITS
                | nonzero - nonzero // width * width
            ).astype(">i8")
            bounds = np.searchsorted(nonzero, np.arange(len(units) + 1) * width)
            yield pa.record_batch(
                {
                    "unit": units,
                    "profile": pack_binary(entries.view(np.uint8), 8 * bounds),
                }
            )


def _sum_by_slot(
    lengths: np.ndarray, slots: np.ndarray, counts: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sum ``counts`` by slot, returning one row per group of consecutive entries. ``lengths`` gives the group sizes."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_slots, lengths) + slots
    return np.bincount(flat_indices, counts, len(lengths) * n_slots).reshape(
        -1, n_slots
    )


def _entries(batch: pa.RecordBatch, side: str) -> Iterator[tuple[np.ndarray, ...]]:
    """Unpack one side's adjacency lists, yielding the units, list lengths, neighbours and counts of each chunk."""
    (neighbours, bounds), (counts, _) = (
        unpack_binary(batch[name], np.uint32) for name in (side, f"n_{side}")
    )
    for chunk, span, lengths in _chunks(bounds):
        yield batch["unit"].to_numpy()[chunk], lengths, neighbours[span], counts[span]


def _chunks(bounds: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    for start, stop in pairwise(
        [*range(0, len(bounds) - 1, CHUNK_UNITS), len(bounds) - 1]
    ):
        yield slice(start, stop), slice(bounds[start], bounds[stop]), np.diff(
            bounds[start : stop + 1]
        )
