"""Serve ``list`` requests, and ``get``, ``value`` and ``rank`` requests by collection id, from a persisted store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_iso_timestamp
from tallyhouse.functions.specs import is_valid_sort_spec, parse_top_spec_column
from tallyhouse.operators.joins import lookup_first, union_all
from tallyhouse.operators.ranking import sort_by_spec
from tallyhouse.operators.skew import join_skewed
from tallyhouse.plans.indicators.calls import SORT_KEYS
from tallyhouse.plans.indicators.reads import (
    select_ranked_entries,
    collect_entries_by_year,
)
from tallyhouse.plans.indicators.replay import BAD_REQUEST, NOT_FOUND, OK
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

_HEADER_COLUMNS = ("id", "indicator", "indicator_value", "creation_time")
_ENTRY_COLUMNS = ("country", "year", "value")


def answer_requests(store_dir: str, requests: DataFrame) -> DataFrame:
    """Answer requests from the store at ``store_dir`` without modifying it. Unrequested id ranges are pruned.

    Each request has a unique ``call_id``, a ``verb`` and, depending on the verb, an ``id``, ``obs_year``, ``country``,
    ``top_spec`` and ``sort_spec``. The result has one row per item, with the HTTP ``status`` and a 1-based ``position``:
    every collection for ``list``, every entry for ``get``, the first match for ``value`` and a year's entries for
    ``rank``. A request that is rejected or has no items produces a single row with position 0.
    """
    snapshot = TableStore(requests.sparkSession, store_dir).snapshot()
    if "headers" not in snapshot:
        raise FileNotFoundError(f"{store_dir} holds no store of collections")
    requests = materialize(requests)
    headers = snapshot.read("headers").select(
        "id", "indicator_code", "indicator_value", format_iso_timestamp("called_at")
    )
    headers = headers.toDF(*_HEADER_COLUMNS)
    entries = snapshot.read("entries", ranges=snapshot.ranges_of("entries", requests))

    def select_requests(verb: str, *columns: str) -> DataFrame:
        return requests.where(F.col("verb") == verb).select("call_id", *columns)

    requested_headers = headers.join(
        requests.select("id").distinct(), "id", "left_semi"
    )
    observations = materialize(requested_headers.join(entries, "id", "left"))
    responses = [
        *_answer_list_requests(select_requests("list", "sort_spec"), headers),
        _answer_get_requests(select_requests("get", "id"), observations),
        _answer_value_requests(
            select_requests("value", "id", "country", "obs_year"), observations
        ),
        _answer_rank_requests(
            select_requests("rank", "id", "obs_year", "top_spec"), observations
        ),
    ]
    return union_all(responses)


def _answer_list_requests(requests: DataFrame, headers: DataFrame) -> list[DataFrame]:
    """Answer ``list`` requests, sorting the headers once per distinct sort order.

    Ids and codes are unique, so sort keys after either one have no effect. That leaves twelve possible sort orders.
    """
    is_valid = is_valid_sort_spec("sort_spec", SORT_KEYS)
    spec = F.concat_ws(",", F.replace("sort_spec", F.lit("+")), F.lit("id"))
    normalized_spec = F.concat(
        F.regexp_extract(spec, "^-?creation_time,", 0),
        F.regexp_extract(spec, "-?(id|indicator)", 0),
    )
    valid_requests = requests.where(is_valid).select(
        "call_id", normalized_spec.alias("order")
    )
    sort_orders = [
        row.order for row in valid_requests.select("order").distinct().collect()
    ]

    def build_listing(order: str) -> DataFrame:
        sorted_headers = sort_by_spec(
            headers, order, SORT_KEYS, tie_break="id"
        ).withColumn("order", F.lit(order))
        joined = join_skewed(
            valid_requests.where(F.col("order") == order),
            sorted_headers,
            ["order"],
            "call_id",
            size=F.lit(1),
        )
        return _rows(joined, "list", F.lit(OK), F.col("position"))

    requests_without_items = (
        requests if headers.isEmpty() else requests.where(~is_valid)
    )
    empty_responses = _rows(
        requests_without_items, "list", F.when(is_valid, OK).otherwise(BAD_REQUEST)
    )
    return [
        empty_responses,
        *run_concurrently(
            headers.sparkSession,
            [partial(build_listing, order) for order in sort_orders],
        ),
    ]


def _answer_get_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    requested = observations.join(requests.select("id").distinct(), "id", "left_semi")
    position = F.when(
        F.col("pos").isNotNull(),
        F.row_number().over(Window.partitionBy("id").orderBy("pos")),
    )
    joined = join_skewed(
        requests,
        requested.withColumn("place", position),
        ["id"],
        "call_id",
        "left",
        size=F.lit(1),
    )
    return _rows(
        joined,
        "get",
        F.when(F.col("indicator").isNull(), NOT_FOUND).otherwise(OK),
        F.col("place"),
    )


def _answer_value_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    matches = lookup_first(
        observations,
        requests.withColumnRenamed("obs_year", "year"),
        ["id", *_ENTRY_COLUMNS[:2]],
        "pos",
    )
    is_found = F.col("id").isNotNull()
    joined = requests.select("call_id").join(matches, "call_id", "left")
    return _rows(
        joined, "value", F.when(is_found, OK).otherwise(NOT_FOUND), F.when(is_found, 1)
    )


def _answer_rank_requests(requests: DataFrame, observations: DataFrame) -> DataFrame:
    entries_by_year = collect_entries_by_year(observations, *_HEADER_COLUMNS)
    joined = join_skewed(
        requests,
        entries_by_year,
        ["id", "obs_year"],
        "call_id",
        "left",
        size=F.size("as_given"),
    )
    error_status = F.when(F.col("as_given").isNull(), NOT_FOUND).when(
        parse_top_spec_column("top_spec").isNull(), BAD_REQUEST
    )
    items = joined.select(
        "call_id",
        *_HEADER_COLUMNS,
        error_status.otherwise(OK).alias("status"),
        select_ranked_entries().alias("items"),
    )
    exploded = items.select(
        "*", F.posexplode_outer("items").alias("place", "entry")
    ).select("*", "entry.*")
    return _rows(exploded, "rank", F.col("status"), F.col("place") + 1)


def _rows(
    items: DataFrame, verb: str, status: Column, position: Column | None = None
) -> DataFrame:
    """Project items onto the response schema. Rows without a position get position 0 and null item columns."""
    item_position = F.lit(position).cast("bigint")
    input_columns = items.columns
    item_columns = {
        name: F.when(
            item_position.isNotNull(), F.col(name) if name in input_columns else None
        )
        for name in _HEADER_COLUMNS + _ENTRY_COLUMNS
    }
    response_columns = {
        "verb": F.lit(verb),
        "status": status,
        "position": F.coalesce(item_position, F.lit(0)),
        **item_columns,
    }
    return items.select(
        "call_id", *[column.alias(name) for name, column in response_columns.items()]
    )
