"""Forecast indicator time series one year ahead."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.indicators.reads import pivot_by_year
from tallyhouse.plans.indicators.responses import YEARS
from tallyhouse.plans.learning.regression import clamp, fit_linear
from tallyhouse.sources.scratch import materialize

# Annual growth is a log difference. Larger magnitudes are treated as structural breaks and clamped to this bound.
MAX_GROWTH = 0.5


def forecast_last_year(
    observations: DataFrame, years: tuple[int, int] = YEARS
) -> DataFrame:
    """Forecast the last of ``years`` for every indicator and country with positive values in the two preceding years.

    A single model pooled across all series regresses annual growth on the latest and long-run growth before that year.
    It is trained on the previous year, so the last year's ``actual`` value never leaks into a ``forecast``.
    """
    first_year, target_year = years
    series = materialize(pivot_by_year(observations, years))
    features = _build_features(first_year, target_year - 1)
    examples = series.withColumns(
        {**features, "growth": _mean_annual_growth(target_year - 2, target_year - 1)}
    )
    predicted_growth = fit_linear(
        examples.dropna(subset=[*features, "growth"]), list(features), "growth"
    )
    last_value = F.col(f"y{target_year - 1}")
    eligible_series = series.where(
        (F.col(f"y{target_year - 2}") > 0) & (last_value > 0)
    ).withColumns(_build_features(first_year, target_year))
    return eligible_series.select(
        "indicator_code",
        "country",
        last_value.alias("last_value"),
        F.col(f"y{target_year}").alias("actual"),
        F.least(last_value * F.exp(predicted_growth), F.lit(sys.float_info.max)).alias(
            "forecast"
        ),
    )


def _build_features(first_year: int, target_year: int) -> dict[str, Column]:
    """Build growth features from the years before ``target_year``."""
    growth_rates = [
        _mean_annual_growth(start_year, target_year - 1)
        for start_year in range(first_year, target_year - 1)
    ]
    return {
        "latest_growth": growth_rates[-1],
        "long_run_growth": F.coalesce(*growth_rates),
    }


def _mean_annual_growth(start_year: int, end_year: int) -> Column:
    """Return the clamped mean annual log growth between two years; null unless both values are positive."""
    return clamp(
        (F.log(f"y{end_year}") - F.log(f"y{start_year}")) / (end_year - start_year),
        -MAX_GROWTH,
        MAX_GROWTH,
    )
