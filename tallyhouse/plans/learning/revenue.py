"""Estimate movie revenue where none was reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import nan_to_null
from tallyhouse.plans.learning.regression import clamp, fit_linear

# Smaller budgets are data entry errors, such as amounts given in millions, and are treated as missing.
MIN_PLAUSIBLE_BUDGET = 1000

# Log amounts are clamped to this bound, so that extreme inputs still produce finite predictions.
_MAX_LOG = 50.0


def predict_revenue(movies: DataFrame, test_every: int = 5) -> DataFrame:
    """Predict the revenue of every movie with a budget, using a log-linear model of budget, votes and popularity.

    ``split`` is ``unknown`` if no revenue was reported, ``test`` if the id is a multiple of ``test_every``, and
    ``train`` otherwise. The model is fitted on the ``train`` split only.
    """
    numeric_columns = ("budget", "revenue", "popularity", "vote_average", "vote_count")
    with_budget = movies.where(nan_to_null("budget") > 0)
    deduplicated = with_budget.groupBy("movie_id").agg(
        *[F.max(nan_to_null(name)).alias(name) for name in numeric_columns]
    )
    deduplicated = deduplicated.withColumn(
        "revenue", F.when(F.col("revenue") > 0, F.col("revenue"))
    )
    is_test = F.col("movie_id") % test_every == 0
    split = (
        F.when(F.col("revenue").isNull(), "unknown")
        .when(is_test, "test")
        .otherwise("train")
    )
    features = _build_features()
    with_features = deduplicated.withColumns(
        {**features, "split": split, "log_revenue": _clamped_log(F.col("revenue"))}
    )
    predicted_log_revenue = fit_linear(
        with_features.where(F.col("split") == "train"), list(features), "log_revenue"
    )
    predicted_revenue = F.exp(clamp(F.col("estimate"), -_MAX_LOG, _MAX_LOG)).alias(
        "predicted_revenue"
    )
    return with_features.withColumn("estimate", predicted_log_revenue).select(
        "movie_id", "split", "revenue", predicted_revenue
    )


def _build_features() -> dict[str, Column]:
    """Build zero-imputed features, each with a missing-value indicator so the model can learn from missingness."""
    raw_features = {
        "log_budget": _clamped_log(
            F.when(F.col("budget") >= MIN_PLAUSIBLE_BUDGET, F.col("budget"))
        ),
        "log_popularity": _clamped_log(F.col("popularity") + 1),
        "log_votes": _clamped_log(F.col("vote_count") + 1.0),
        "rating": F.when(F.col("vote_average").between(0, 10), F.col("vote_average")),
    }
    imputed = {
        name: F.coalesce(feature, F.lit(0.0)) for name, feature in raw_features.items()
    }
    return imputed | {
        f"no_{name}": feature.isNull().cast("double")
        for name, feature in raw_features.items()
    }


def _clamped_log(amount: Column) -> Column:
    return clamp(F.log(amount), -_MAX_LOG, _MAX_LOG)
