"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Based on Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.neighbours import NeighbourTable, read_profiles
from tallyhouse.sources.scratch import RollingTable

# A move is large if it removes or adds more than this fraction of a class's tokens.
_LARGE_UNIT_FRACTION = 0.05
# Defer some small moves to a later sweep, otherwise two neighbours could keep swapping classes.
_MOVE_FRACTION = 0.85
_MOVE_SCHEMA = "unit int, class int, target int, is_large boolean, gain double"


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int = 12
) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix whose row and column sums match.

    Class 0 is reserved for row 0, the text boundary. The most frequent rows each start in their own class, and the rest
    in the last class. Each row then moves in turn to the class with the highest likelihood gain, until few rows move.
    """
    sizes = bigrams.sum(axis=1)
    movable = [
        row for row in np.argsort(-sizes, kind="stable").tolist() if row and sizes[row]
    ]
    classes = np.full(len(bigrams), n_classes - 1)
    classes[0] = 0
    classes[movable] = np.minimum(np.arange(1, len(movable) + 1), n_classes - 1)
    pairs = class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_sweeps):
        previous_classes = classes.copy()
        for row in movable:
            self_loops = bigrams[row, row]
            current = classes[row]
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[row], bigrams[:, row])
            )
            outgoing[current] -= self_loops
            incoming[current] -= self_loops
            _add_to_class(pairs, current, -outgoing, -incoming, -self_loops)
            gains = _likelihood_gains(pairs, outgoing, incoming, self_loops)
            best = 1 + gains[1:].argmax()
            classes[row] = best if gains[best] > gains[current] + 1e-6 else current
            _add_to_class(pairs, classes[row], outgoing, incoming, self_loops)
        if np.count_nonzero(classes != previous_classes) <= len(movable) // 100:
            break
    return classes


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate bigram counts into a class-by-class matrix."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def exchange_classes_distributed(
    neighbours: NeighbourTable, classes: DataFrame, n_classes: int, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Refine a table of ``unit`` and ``class`` assignments, and return it with the class bigram counts.

    In each sweep, tasks find every unit's best class with all other assignments fixed. Moves that help individually can
    hurt in combination, so the set is halved until the recomputed likelihood improves; the rest are re-evaluated in the
    next sweep. Stops when no move helps, or when applying most moves gains less than ``tolerance`` nats per token.
    """
    pairs = neighbours.class_bigrams(classes, n_classes)
    moves_table = RollingTable()
    for sweep in count():
        with neighbours.profiles(classes, n_classes) as profiles:
            moves = moves_table.advance(
                profiles.mapInArrow(partial(_find_best_moves, pairs), _MOVE_SCHEMA)
            )
        for is_selected, is_majority in _candidate_move_filters(moves, sweep):
            classes = moves.select(
                "unit",
                F.when(is_selected, F.col("target"))
                .otherwise(F.col("class"))
                .alias("class"),
            )
            new_pairs = neighbours.class_bigrams(classes, n_classes)
            if (gain := _log_likelihood(new_pairs) - _log_likelihood(pairs)) > 0:
                pairs = new_pairs
                break
        else:
            return moves.select("unit", "class"), pairs
        if is_majority and gain < tolerance * pairs.sum():
            return classes, pairs


def _find_best_moves(
    pairs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each unit's best class as ``target``, keeping its current class unless another improves the likelihood."""
    totals = pairs.sum(axis=1)
    for units, current, outgoing, incoming, self_loops in read_profiles(
        batches, len(pairs)
    ):
        rows = np.arange(len(units))
        gains = _batch_likelihood_gains(pairs, current, outgoing, incoming, self_loops)
        best = 1 + gains[:, 1:].argmax(axis=1)
        gain = gains[rows, best] - gains[rows, current]
        target = np.where((current > 0) & (gain > 1e-6), best, current).astype(np.int32)
        is_large = outgoing.sum(axis=1) > _LARGE_UNIT_FRACTION * np.minimum(
            totals[current], totals[target]
        )
        yield pa.record_batch(
            {
                "unit": units,
                "class": current,
                "target": target,
                "is_large": is_large,
                "gain": gain,
            }
        )


def _candidate_move_filters(
    moves: DataFrame, sweep: int
) -> Iterator[tuple[Column, bool]]:
    """Yield filters for progressively smaller sets of moves, each with a flag for whether it covers most moves.

    The first selects most small moves and the best large move into or out of each class. The last selects only the
    single best move. Collects one row to the driver per class pair and ``is_large`` value.
    """
    grouped = moves.where("target <> class").groupBy("class", "target", "is_large")
    groups = grouped.agg(
        F.max(F.struct("gain", "unit")).alias("best"), F.count("*").alias("n")
    ).collect()
    groups.sort(key=lambda group: group.best, reverse=True)
    used_classes, large_units = set(), []
    for group in groups:
        if group.is_large and used_classes.isdisjoint(group[:2]):
            used_classes.update(group[:2])
            large_units.append(group.best.unit)
    n_selected = len(large_units) + _MOVE_FRACTION * sum(
        group.n for group in groups if not group.is_large
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(sweep), "unit"), 11) / float(
        2**53
    )
    fraction = 1.0
    while fraction * n_selected > 1:
        in_small_sample = ~F.col("is_large") & (
            uniform_hash < fraction * _MOVE_FRACTION
        )
        forced_units = [
            groups[0].best.unit,
            *large_units[: int(fraction * len(large_units))],
        ]
        yield in_small_sample | F.col("unit").isin(
            forced_units
        ), 2 * fraction * n_selected > sum(group.n for group in groups)
        fraction /= 2
    if groups:
        yield F.col("unit") == groups[0].best.unit, False


def _batch_likelihood_gains(
    pairs: np.ndarray,
    current: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute ``_likelihood_gains`` per word, as if it alone were removed from its ``current`` class in ``pairs``."""
    rows = np.arange(len(current))
    diagonal = pairs.diagonal()
    totals = pairs.sum(axis=1)
    sizes = outgoing.sum(axis=1)
    distinct_sizes, size_index = np.unique(sizes, return_inverse=True)
    gains = _n_log_n_delta(diagonal, outgoing + incoming + self_loops[:, None])
    gains -= (2 * _n_log_n_delta(totals, distinct_sizes[:, None]))[size_index]
    within_class = outgoing[rows, current] + incoming[rows, current] - self_loops
    current_gains = 2 * _n_log_n_delta(totals[current], -sizes) - _n_log_n_delta(
        diagonal[current], -within_class
    )
    for matrix, added, opposite in (
        (pairs.T, outgoing, incoming),
        (pairs, incoming, outgoing),
    ):
        same_class = added[rows, current] - self_loops
        affected = np.flatnonzero(same_class)
        gains[affected] += _n_log_n_delta(
            matrix[current[affected]] - opposite[affected], same_class[affected, None]
        )

    matrix = np.vstack([pairs.T, pairs])
    added = np.hstack([outgoing, incoming])
    added[rows, current] = added[rows, current + len(pairs)] = 0
    nonzero = np.flatnonzero(added > 0)
    baseline = _n_log_n(matrix)
    words = nonzero // len(matrix)
    counts = added.take(nonzero)
    contexts = nonzero - words * len(matrix)
    cells = contexts * len(pairs) + current[words]
    current_gains -= np.bincount(
        words,
        _n_log_n(matrix.take(cells) - counts) - baseline.take(cells),
        len(current),
    )
    # Many words co-occur with the same class equally often, so compute these logarithms once per distinct combination.
    encoded = pa.array(
        counts.astype(np.int64) * len(matrix) + contexts
    ).dictionary_encode()
    counts, contexts = np.divmod(encoded.dictionary.to_numpy(), len(matrix))
    cross_terms = _n_log_n(matrix[contexts] + counts[:, None].astype(float))
    cross_terms -= baseline[contexts]
    cross_terms[np.arange(len(contexts)), contexts % len(pairs)] = 0
    gains += _segment_sums(
        cross_terms,
        encoded.indices.to_numpy(),
        np.bincount(words, minlength=len(current)),
    )
    gains[rows, current] = current_gains
    return gains


def _segment_sums(
    table: np.ndarray, index: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum each segment of ``table[index]``, adding one row per segment at a time to stay within the CPU cache."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    sums = np.zeros((len(lengths), table.shape[1]))
    for offset, n_active in enumerate(
        (len(lengths) - np.cumsum(np.bincount(lengths)[:-1])).tolist()
    ):
        sums[:n_active] += table.take(index[starts[:n_active] + offset], axis=0)
    return sums[np.argsort(order)]


def _log_likelihood(pairs: np.ndarray) -> float:
    return (
        _n_log_n_delta(0, pairs).sum() - 2 * _n_log_n_delta(0, pairs.sum(axis=1)).sum()
    )


def _add_to_class(
    pairs: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    pairs[target, :] += outgoing
    pairs[:, target] += incoming
    pairs[target, target] += self_loops


def _likelihood_gains(
    pairs: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word with these neighbour counts to each class."""
    diagonal = pairs.diagonal()
    directions = (pairs.T, outgoing), (pairs, incoming)
    cross_terms = sum(
        _n_log_n_delta(matrix[added > 0], added[added > 0, None]).sum(axis=0)
        for matrix, added in directions
    )
    diagonal_correction = (
        _n_log_n_delta(diagonal, outgoing + incoming + self_loops)
        - _n_log_n_delta(diagonal, outgoing)
        - _n_log_n_delta(diagonal, incoming)
    )
    return (
        cross_terms
        + diagonal_correction
        - 2 * _n_log_n_delta(pairs.sum(axis=1) + incoming, outgoing.sum() + self_loops)
    )


def _n_log_n_delta(counts: np.ndarray, added: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when ``counts`` increases by ``added``. Assumes integer values."""
    return _n_log_n(counts + added) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
