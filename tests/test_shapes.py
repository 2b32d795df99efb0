"""Tests comparing response schema profiling with Python's JSON parser. The edge-case responses are synthetic."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.plans.indicators import queries
from tallyhouse.plans.indicators.shapes import (
    UNREADABLE,
    parse_strict_json,
    profile_response_schemas,
    shape_of,
)
from tests.messy import generate_call_log
from tests.support import to_multiset, data_dir, make_df, rows, evaluate_expression


def shape(value: object) -> str:
    if isinstance(value, dict):
        return f"OBJECT<{', '.join(f'{name}: {shape(value[name])}' for name in sorted(value))}>"
    if isinstance(value, list):
        element_types = {shape(element) for element in value} - {"VOID"} or {"VOID"}
        return f"ARRAY<{element_types.pop() if len(element_types) == 1 else 'VARIANT'}>"
    return {str: "STRING", bool: "BOOLEAN", type(None): "VOID"}.get(
        type(value), "NUMBER"
    )


def get_response_shapes(response: str | None) -> list[tuple[str, str]]:
    try:
        document = json.loads(response or "")
    except ValueError:
        return [("response", UNREADABLE)]
    match document:
        case [header, list(records), *_]:
            return [
                ("header", shape(header)),
                *[("record", shape(record)) for record in records],
            ]
    return [("response", shape(document))]


def compute_expected_shape_stats(calls: list[dict]) -> Counter:
    occurrences_by_shape = defaultdict(set)
    for call in calls:
        for key, n in Counter(
            get_response_shapes(call["response"]) if call["verb"] == "import" else []
        ).items():
            occurrences_by_shape[key].add((n, call["called_at"], call["call_id"]))
    columns = {
        key: zip(*occurrences) for key, occurrences in occurrences_by_shape.items()
    }
    return to_multiset(
        (*key, sum(n), len(n), min(times), max(times), min(ids))
        for key, (n, times, ids) in columns.items()
    )


def test_call_log_schema_profile_matches_python_reference(spark):
    calls = pq.read_table(f"{data_dir('sf0.01')}/indicator_calls.parquet").to_pylist()
    assert to_multiset(
        queries.provider_formats(spark, data_dir("sf0.01"))
    ) == compute_expected_shape_stats(calls)


def test_profiling_handles_schema_drift_malformed_responses_and_duplicate_calls():
    drifted = '[{"page": 1}, [{"value": 1}, {"value": 2.5}, {"value": "3"}, {"amount": 1e30}, null, [true]]]'
    responses = [
        drifted,
        "[null, []]",
        '[{}, "[1]"]',
        "[{}, null]",
        "null",
        '{"error": 5}',
        "[{},[{}]] more",
        None,
    ]
    edge_case_calls = [
        {
            "call_id": -day,
            "called_at": datetime(2021, 1, day),
            "verb": "import",
            "response": response,
        }
        for day, response in enumerate(responses, 1)
    ]
    calls = generate_call_log(Random(3)) + edge_case_calls + edge_case_calls
    assert to_multiset(
        profile_response_schemas(make_df("indicator_calls", calls))
    ) == compute_expected_shape_stats(calls)
    assert rows(profile_response_schemas(make_df("indicator_calls"))) == []


def test_shape_requires_single_valid_json_value_and_preserves_type_like_field_names():
    json_strings = [
        '{"DOUBLE": [1, 2.5]}',
        " 7 ",
        "",
        "1 2",
        "1,2",
        "[1",
        '{"a": 1, "a": 2}',
        None,
    ]
    shapes = evaluate_expression(
        shape_of(parse_strict_json(F.col("x"))), "string", json_strings
    )
    assert shapes == ["OBJECT<DOUBLE: ARRAY<NUMBER>>", "NUMBER", *[None] * 6]


def test_response_is_parsed_once(spark):
    plan = (
        queries.provider_formats(spark, data_dir("sf0.001"))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("parseJson") == 1
