"""Plan sequence packing from a length histogram. Plan size and cost depend on sequence length, not corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Patterns are enumerated for this many lengths at a time.
_N_TOP_CANDIDATES = 64


class Layout(NamedTuple):
    """A group of ``repeats`` sequences with the same ``contents``, given as ``(length, count)`` pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Pack exactly ``histogram[n]`` pieces of each length n into layouts of capacity ``len(histogram) - 1``.

    Repeat counts for all patterns of up to three pieces that fill a sequence are fitted to the histogram and rounded,
    and the remaining pieces are packed by best fit. A pair that fills a sequence is always a good choice, but a triple
    may consume pieces that would have filled gaps elsewhere. A second plan is therefore built without the triples, and
    the plan with fewer sequences is returned.
    """
    patterns, fitted_counts = fit_pattern_counts(histogram.astype(float))
    repeats = np.rint(fitted_counts).astype(np.int64)
    plans = []
    for is_allowed in (True, patterns[:, 2] == 0):
        remaining = histogram.tolist()
        selected = sorted(
            np.flatnonzero((repeats > 0) & is_allowed),
            key=lambda row: patterns[row, ::-1].tolist(),
        )
        layouts = [
            _apply_pattern(patterns[row].tolist(), int(repeats[row]), remaining)
            for row in selected
        ]
        plans.append(
            pack_best_fit([layout for layout in layouts if layout.repeats], remaining)
        )
    return min(plans, key=lambda plan: sum(layout.repeats for layout in plan))


def fit_pattern_counts(
    demand: np.ndarray, tolerance: float = 0.05
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns of three lengths that exactly fill a sequence (0 is an empty slot), and their repeat counts.

    Solves non-negative least squares with the Lawson-Hanson active-set method, using at most one pattern per length.
    The inverse Gram matrix is updated incrementally as patterns enter and leave the active set, so the running time is
    cubic in the number of active patterns. Stops when no pattern would reduce the error at a rate above ``tolerance``.
    """
    size = len(demand)
    is_piece = np.arange(len(demand)) > 0
    active = np.empty((0, 3), int)
    repeats = np.empty(0)
    inverse = np.zeros((0, 0))
    for _ in range(10 * size):
        supply = np.bincount(active.ravel(), np.repeat(repeats, 3), size)
        n = len(active)
        if (
            best := _find_improving_pattern((demand - supply) * is_piece, tolerance)
        ) is None:
            break
        entering = np.bincount(best, minlength=size) * is_piece
        gram_column = entering[active].sum(axis=1).astype(float)
        direction = np.append(inverse[:n, :n] @ gram_column, -1)
        if (
            schur_complement := entering @ entering - gram_column @ direction[:n]
        ) < 1e-9:
            break
        if n == len(inverse):
            inverse = np.pad(inverse, (0, n // 2 + 1))
        inverse[n, :] = inverse[:, n] = 0
        inverse[: n + 1, : n + 1] += np.outer(direction, direction / schur_complement)
        active, repeats = _solve_active_set(
            np.vstack([active, best]), np.append(repeats, 0), inverse, demand * is_piece
        )
    return active, repeats


def pack_best_fit(layouts: list[Layout], remaining: list[int]) -> list[Layout]:
    """Pack the remaining pieces using best-fit decreasing. Identical sequences are updated as a group."""
    capacity = len(remaining) - 1
    by_free_space: list[list[Layout]] = [[] for _ in remaining]
    for layout in layouts:
        by_free_space[
            capacity - sum(length * n for length, n in layout.contents)
        ].append(layout)
    by_free_space[capacity].append(Layout(sum(remaining), ()))
    for length in range(capacity, 0, -1):
        n_remaining = remaining[length]
        free_space = length
        while n_remaining:
            while not by_free_space[free_space]:
                free_space += 1
            repeats, contents = by_free_space[free_space].pop()
            n_per_seq = min(free_space // length, n_remaining)
            n_filled = min(repeats, n_remaining // n_per_seq)
            if n_filled < repeats:
                by_free_space[free_space].append(Layout(repeats - n_filled, contents))
            by_free_space[free_space - n_per_seq * length].append(
                Layout(n_filled, (*contents, (length, n_per_seq)))
            )
            n_remaining -= n_filled * n_per_seq
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]


def _find_improving_pattern(residual: np.ndarray, tolerance: float) -> list[int] | None:
    """Return a pattern whose lengths have a mean residual demand above ``tolerance``, or ``None`` if none exists.

    At least one of its lengths must have a residual above ``tolerance``. Patterns are therefore enumerated lazily, in
    batches of lengths by descending residual, and the best pattern of the first qualifying batch is returned.
    """
    capacity = len(residual) - 1
    is_piece = np.minimum(np.arange(len(residual)), 1.0)
    # Entry [a, b] of these tables corresponds to the third length, capacity - a - b.
    third_residual, third_is_piece = (
        sliding_window_view(
            np.append(values[::-1], np.full(capacity, fill_value)), capacity // 2 + 1
        )
        for values, fill_value in ((residual, -np.inf), (is_piece, 1))
    )
    candidates = np.argsort(-residual, kind="stable")[
        : np.count_nonzero(residual > tolerance)
    ]
    for first_lengths in np.split(
        candidates, range(_N_TOP_CANDIDATES, len(candidates), _N_TOP_CANDIDATES)
    ):
        sums = (
            residual[first_lengths, None]
            + residual[: capacity // 2 + 1]
            + third_residual[first_lengths]
        )
        slopes = sums / (
            1 + is_piece[: capacity // 2 + 1] + third_is_piece[first_lengths]
        )
        if slopes.max(initial=-np.inf) > tolerance:
            row, second_length = np.unravel_index(slopes.argmax(), slopes.shape)
            return sorted(
                [
                    first_lengths[row],
                    second_length,
                    capacity - first_lengths[row] - second_length,
                ],
                reverse=True,
            )
    return None


def _solve_active_set(
    active: np.ndarray, repeats: np.ndarray, inverse: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the active set's unconstrained least-squares solution, dropping patterns whose count reaches 0."""
    while True:
        n = len(active)
        block = inverse[:n, :n]
        solution = block @ demand[active].sum(axis=1)
        negative = np.flatnonzero(solution < 0)
        if not len(negative):
            return active, solution
        step_sizes = repeats[negative] / (repeats[negative] - solution[negative])
        leaving = negative[step_sizes.argmin()]
        repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
        block -= np.outer(block[leaving], block[leaving] / block[leaving, leaving])
        for values in (block, block.T, active, repeats):
            values[leaving] = values[-1]
        active, repeats = active[:-1], repeats[:-1]


def _apply_pattern(pattern: list[int], repeats: int, remaining: list[int]) -> Layout:
    """Apply a pattern up to ``repeats`` times, limited by the available pieces, and update ``remaining`` in place."""
    contents = Counter(filter(None, pattern))
    feasible_repeats = min(
        repeats, *(remaining[length] // n for length, n in contents.items())
    )
    for length, n in contents.items():
        remaining[length] -= feasible_repeats * n
    return Layout(feasible_repeats, tuple(contents.items()))
