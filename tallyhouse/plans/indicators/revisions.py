"""Detect provider changes that are not yet reflected in stored collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.indicators.calls import (
    CALL_ORDER,
    get_import_attempts,
    filter_successful_imports,
)


def find_pending_revisions(calls: DataFrame) -> DataFrame:
    """Return the values ``revised``, ``added`` or ``withdrawn`` between each code's first and latest response.

    Collections are never refreshed, so this shows what deleting and re-importing one would change. If a country has
    several entries for a year, the first is used.
    """
    version = F.struct(*CALL_ORDER, "entries")
    version_pairs = (
        filter_successful_imports(get_import_attempts(calls))
        .groupBy("indicator_code")
        .agg(F.min(version).alias("stored"), F.max(version).alias("latest"))
        .where(F.col("stored.call_id") != F.col("latest.call_id"))
    )
    exploded_versions = F.posexplode(F.array("stored.entries", "latest.entries")).alias(
        "side", "entries"
    )

    def get_first_value(side: int) -> Column:
        return F.min_by("value", F.when(F.col("side") == side, F.col("pos")))

    stored = F.col("stored_value")
    latest = F.col("latest_value")
    return (
        version_pairs.select("indicator_code", exploded_versions)
        .select("indicator_code", "side", F.inline("entries"))
        .where(F.col("country").isNotNull())
        .groupBy("indicator_code", "country", "year")
        .agg(
            get_first_value(0).alias("stored_value"),
            get_first_value(1).alias("latest_value"),
        )
        .where(~stored.eqNullSafe(latest))
        .withColumn(
            "change",
            F.when(stored.isNull(), "added")
            .when(latest.isNull(), "withdrawn")
            .otherwise("revised"),
        )
    )
