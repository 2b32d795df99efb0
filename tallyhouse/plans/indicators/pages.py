"""Reassemble series from the provider's paginated responses.

A *fetch* is one attempt to download a series. Its pages may be out of order, duplicated or missing. Pages from
different fetches are never combined, since the provider may have revised the series in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.merge import earliest_rows
from tallyhouse.operators.sizing import ensure_min_parallelism
from tallyhouse.plans.indicators.calls import is_valid_code
from tallyhouse.plans.indicators.responses import (
    extract_entries,
    parse_pagination,
    with_parsed_records,
)

FETCH_KEYS = ["fetch_id", "indicator_code"]
LANDING_ORDER = ("fetched_at", "landing_id")


def deduplicate_pages(
    raw_pages: DataFrame, years: tuple[int, int], keep_zero: bool
) -> DataFrame:
    """Keep the earliest valid row per fetch and ``page``. A fetch's invalid rows collapse into one with a null page."""
    parsed = with_parsed_records(
        ensure_min_parallelism(raw_pages),
        F.when(is_valid_code(F.col("indicator_code")), F.col("response")),
    )
    pagination = parse_pagination(
        F.when(F.get("records", 0).isNotNull(), F.col("response"))
    )
    pages = parsed.withColumn("paging", pagination).select(
        *FETCH_KEYS,
        *LANDING_ORDER,
        F.when(F.col("paging.pages").isNotNull(), F.col("paging.page")).alias("page"),
        "paging.pages",
        F.get("records", 0)["indicator"]["value"].alias("indicator_value"),
        F.array_size("records").alias("n_records"),
        extract_entries(F.col("records"), years, keep_zero).alias("entries"),
    )
    return earliest_rows(pages, [*FETCH_KEYS, "page"], LANDING_ORDER)


def validate_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch with its first page's landing metadata and label, and a ``reason`` if it can't be imported.

    The reason is ``invalid_code``, or ``incomplete`` unless the fetch has exactly pages 1 to n, each reporting n pages.
    """
    n = F.count("page")
    total = F.when(F.col("page").isNotNull(), F.col("pages"))
    is_complete = (
        (F.min("page") == 1)
        & (F.max("page") == n)
        & (F.min(total) == n)
        & (F.max(total) == n)
    )
    is_valid = is_valid_code(F.col("indicator_code"))
    reason = (
        F.when(~is_valid, "invalid_code")
        .when(is_complete, None)
        .otherwise("incomplete")
    )
    first_page = F.min_by(F.struct(*LANDING_ORDER, "indicator_value"), "page").alias(
        "first"
    )
    return (
        pages.groupBy(*FETCH_KEYS)
        .agg(reason.alias("reason"), first_page)
        .select(*FETCH_KEYS, "reason", "first.*")
    )


def combine_page_entries(pages: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the entries and ``id`` of each fetch in ``headers``, with ``pos`` offset by earlier pages' records."""
    valid_pages = pages.dropna(subset=["page"]).select(
        *FETCH_KEYS, "landing_id", "page", "n_records"
    )
    matched_pages = valid_pages.join(headers.select(*FETCH_KEYS, "id"), FETCH_KEYS)
    offset = F.sum("n_records").over(Window.partitionBy("id").orderBy("page")) - F.col(
        "n_records"
    )
    with_offsets = pages.join(
        matched_pages.select("landing_id", "id", offset.alias("before")), "landing_id"
    )
    entries = with_offsets.select("id", "page", "before", F.inline("entries"))
    return entries.withColumn("pos", F.col("before") + F.col("pos")).drop("before")
