"""Least-squares regression as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str, ridge: float = 1e-3
) -> Column:
    """Fit a linear model with an intercept and return a prediction column for any DataFrame with the same features.

    A single aggregation computes the normal equations, whose size depends only on the number of features. The small
    ``ridge`` penalty keeps them solvable with constant features or empty input; with empty input the prediction is 0.
    Features and labels must be finite and non-null.
    """
    terms = [F.lit(1.0), *map(F.col, features), F.col(label)]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = examples.agg(*[F.sum(terms[row] * terms[col]) for row, col in pairs]).first()
    moments = np.zeros((len(terms), len(terms)))
    for (row, col), value in zip(pairs, sums):
        moments[row, col] = moments[col, row] = value or 0.0
    weights = np.linalg.solve(
        moments[:-1, :-1] + ridge * np.eye(len(terms) - 1), moments[:-1, -1]
    )
    return sum(term * float(weight) for term, weight in zip(terms, weights))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
