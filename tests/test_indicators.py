"""Test the collection store and call log replay. All responses, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta
from random import Random

import pytest

from tallyhouse.plans.indicators import reads
from tallyhouse.plans.indicators.calls import validate_calls
from tallyhouse.plans.indicators.replay import replay_calls
from tallyhouse.plans.indicators.requests import answer_requests
from tallyhouse.plans.indicators.responses import parse_envelopes
from tallyhouse.plans.indicators.store import CollectionStore
from tests.messy import generate_call_log, deduplicate_and_sort_calls
from tests.support import to_multiset, make_df, rows


def response(*entries: tuple) -> str:
    records = [
        {
            "indicator": {"value": "Label"},
            "country": {"value": country},
            "date": period,
            "value": value,
        }
        for country, period, value in entries
    ]
    return json.dumps([{"page": 1}, records])


SERIES_RESPONSE = response(
    ("A", "2012Q1", 1.5),
    ("B", "2012", 0),
    ("C", "2012", None),
    ("D", "2012", 9),
    ("A", "2012Q2", 1.5),
)


def make_call_log_df(*calls: tuple, first_id: int = 1):
    start = datetime(2020, 3, 2)
    fields = ("verb", "indicator_code", "response")
    return make_df(
        "indicator_calls",
        [
            {
                "call_id": call_id,
                "called_at": start + timedelta(seconds=call_id),
                **dict(zip(fields, call)),
            }
            for call_id, call in enumerate(calls, first_id)
        ],
    )


@pytest.fixture
def store(spark, tmp_path):
    return CollectionStore.open(spark, str(tmp_path / "store"))


def test_envelope_must_be_complete_array_with_records_as_second_element():
    record = '{"date": "2014", "value": 1}'
    valid_responses = [f"[null,[{record}]]", f' [ "[" ,\n[ {record} ] , 3 ] ']
    invalid_responses = [
        None,
        "",
        "<html>",
        "[{}]",
        "[{},null]",
        f"[{{}},{record}]",
        f"[{{}},[{record}]",
        f"[{{}},[{record}]] and more",
        f"[{{}},[{record}]],[]",
        f"[{{}},[{record},null]]",
        f"[{{}},[{record},1]]",
        "[{},[{'value': 1}]]",
        '[{},[{"value": NaN}]]',
        json.dumps([{}, f"[{record}]"]),
    ]
    parsed_df = parse_envelopes(
        make_df(
            "call_id int, response string",
            enumerate(valid_responses + invalid_responses),
        )
    )
    assert to_multiset(parsed_df) == to_multiset(
        (call_id, 0, None, None, "2014", 1.0) for call_id in range(len(valid_responses))
    )


def test_type_mismatch_nulls_only_the_affected_field():
    payload = '[{}, [{"country": "A", "date": "2014", "value": "12"}, {"country": {"value": "B"}, "value": 2}]]'
    parsed_df = parse_envelopes(make_df("call_id int, response string", [(1, payload)]))
    assert rows(parsed_df) == [
        (1, 0, None, None, "2014", None),
        (1, 1, None, "B", None, 2.0),
    ]


def test_empty_store_returns_no_rows_or_not_found(store):
    assert (
        rows(store.list("+id"))
        == rows(store.fetch(make_df("id bigint", [(1,)])))
        == rows(store.observations())
        == []
    )
    assert rows(store.delete_calls(make_call_log_df(("delete", "X")))) == [
        (1, "X", "not_found", None, 0)
    ]


def test_reimport_after_delete_does_not_reuse_id(store):
    def collect_outcomes(results_df):
        return [
            row[1:]
            for row in sorted(rows(results_df.select("call_id", "status", "id")))
        ]

    imports_df = make_call_log_df(
        ("import", "X", SERIES_RESPONSE),
        ("import", "X", SERIES_RESPONSE),
        ("import", "X?", SERIES_RESPONSE),
        ("import", "X", "[{}]"),
    )
    initial_outcomes = collect_outcomes(store.import_calls(imports_df))
    assert initial_outcomes == [
        ("created", 1),
        ("exists", 1),
        ("invalid", None),
        ("not_found", None),
    ]
    version = store.tables.snapshot().version
    assert collect_outcomes(store.import_calls(imports_df))[:2] == [
        ("exists", 1),
        ("exists", 1),
    ]
    assert store.tables.snapshot().version == version

    delete_results_df = store.delete_calls(
        make_call_log_df(("delete", "X"), ("delete", "X"), first_id=5)
    )
    assert sorted(rows(delete_results_df)) == [
        (5, "X", "deleted", 1, 3),
        (6, "X", "not_found", None, 0),
    ]
    assert (
        rows(store.tables.read("entries")) == rows(store.tables.read("headers")) == []
    )
    assert collect_outcomes(
        store.import_calls(
            make_call_log_df(("import", "X", SERIES_RESPONSE), first_id=7)
        )
    ) == [("created", 2)]


def test_store_supports_list_fetch_lookup_and_rank(store):
    store.import_calls(
        make_call_log_df(
            ("import", "b", SERIES_RESPONSE),
            ("import", "Bare", response(("A", "1999", 1))),
        )
    )
    assert rows(store.list("+indicator")) == [
        (1, "/collections/2", 2, "2020-03-02T00:00:02Z", "Bare"),
        (2, "/collections/1", 1, "2020-03-02T00:00:01Z", "b"),
    ]
    with pytest.raises(ValueError):
        store.list("+size")

    documents_df = reads.as_documents(
        store.fetch(make_df("id bigint", [(1,), (2,), (2,), (3,)]))
    )
    entries_by_id = dict(rows(documents_df.select("id", "entries")))
    assert entries_by_id == {
        1: [("A", 2012, 1.5), ("D", 2012, 9), ("A", 2012, 1.5)],
        2: [],
    }

    request_rows = [(1, "D", "2"), (2, "d", "-1"), (3, "B", "1000")]
    requests_df = make_df(
        "call_id int, country string, top_spec string", request_rows
    ).selectExpr("*", "'b' AS indicator_code", "2012 AS obs_year")
    assert rows(reads.lookup_values(store.observations(), requests_df)) == [
        (1, 1, "b", "D", 2012, 9.0)
    ]
    ranked_df = reads.rank_years(store.observations(), requests_df).select(
        "call_id", "position", "country"
    )
    assert sorted(rows(ranked_df)) == [(1, 1, "D"), (1, 2, "A"), (2, 1, "A")]


def test_reads_and_deletes_collection_by_id(store):
    store.import_calls(
        make_call_log_df(
            ("import", "X", SERIES_RESPONSE), ("import", "Y", SERIES_RESPONSE)
        )
    )
    assert rows(store.value(2, 2012, "A")) == [(2, "Y", "Label", "A", 2012, 1.5)]
    assert rows(store.value(2, 2012, "B")) == rows(store.rank(3, 2012)) == []
    rankings = {
        spec: [row.country for row in store.rank(1, 2012, spec).collect()]
        for spec in (None, "1", "2", "-2")
    }
    assert rankings == {
        None: ["A", "D", "A"],
        "1": ["D"],
        "2": ["D", "A"],
        "-2": ["A", "A"],
    }
    with pytest.raises(ValueError):
        store.rank(1, 2012, "--1")

    assert to_multiset(
        store.delete(make_df("id bigint", [(1,), (1,), (7,)]))
    ) == to_multiset([(1, "deleted"), (7, "not_found")])
    assert rows(store.delete(make_df("id bigint", [(1,)]))) == [(1, "not_found")]
    assert (
        rows(store.tables.read("entries").select("id").distinct())
        == rows(store.list().select("id"))
        == [(2,)]
    )


def test_import_respects_years_and_keep_zero_options(store):
    calls_df = make_call_log_df(
        ("import", "X", response(("A", "1999", 0), ("A", "2012", 1)))
    )
    store.import_calls(calls_df, years=(1990, 1999), keep_zero=True)
    assert rows(store.tables.read("entries")) == [(1, 0, "A", 1999, 0.0, None)]


def test_import_interrupted_between_writes_causes_no_data_loss_or_id_gap(
    store, monkeypatch
):
    store.import_calls(make_call_log_df(("import", "X", SERIES_RESPONSE)), run=1)
    calls_df = make_call_log_df(
        ("import", "X", SERIES_RESPONSE), ("import", "Y", SERIES_RESPONSE)
    )
    write_part = store.tables.write_part

    def fail_on_headers_write(name, *args):
        if name == "headers":
            raise InterruptedError
        return write_part(name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.tables, "write_part", fail_on_headers_write)
        store.import_calls(calls_df, run=2)
    assert store.tables.read("entries").count() == 3
    store.import_calls(calls_df, run=2)
    assert to_multiset(
        store.inventory().select("id", "created_in_run", "n_entries")
    ) == to_multiset([(1, 1, 3), (2, 2, 3)])


def test_validation_routes_each_call_to_exactly_one_table(tmp_path):
    calls_df = make_df("indicator_calls", generate_call_log(Random(3)))
    validated_tables = validate_calls(calls_df, str(tmp_path))
    rejected_df = validated_tables.read("refused").drop("argument", "given")
    assert to_multiset(validated_tables.read("accepted")) + to_multiset(
        rejected_df
    ) == to_multiset(calls_df.distinct())


def get_importable_entries(call: dict) -> set | None:
    """Return the (year, country) pairs an import would store, or None if the response is invalid or has no records."""
    try:
        records = json.loads(call["response"])[1]
    except (TypeError, ValueError, IndexError):
        return None
    valid_records = [
        record
        for record in records or []
        if record["value"] and re.match("201[2-7]", record["date"] or "")
    ]
    return (
        {
            (int(record["date"][:4]), (record["country"] or {}).get("value"))
            for record in valid_records
        }
        if records
        else None
    )


def replay_calls_sequentially(
    calls: list[dict], rejected_ids: set[int]
) -> tuple[dict, dict]:
    active_collections, results, n_created = {}, {}, 0
    for call in deduplicate_and_sort_calls(calls):
        verb = call["verb"]
        code = call["indicator_code"]
        is_rejected = call["call_id"] in rejected_ids
        collection_id, entries = active_collections.get(code, (None, set()))
        countries = {country for year, country in entries if year == call["obs_year"]}
        found = {
            "import": is_rejected or get_importable_entries(call) is not None,
            "list": True,
            "get": collection_id,
            "delete": collection_id,
            "value": call["country"] in countries - {None},
            "rank": countries,
        }.get(verb)
        status = 404 if not found else 400 if is_rejected else 200
        if (verb, status, collection_id) == ("import", 200, None):
            n_created += 1
            status, collection_id, active_collections[code] = (
                201,
                n_created,
                (n_created, get_importable_entries(call)),
            )
        if verb == "delete":
            active_collections.pop(code, None)
        results[call["call_id"]] = (
            verb,
            status,
            collection_id if status < 300 and verb != "list" else None,
        )
    return results, active_collections


def test_replay_matches_sequential_reference(store, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    calls = generate_call_log(Random(4), n_calls=900)
    rejected_df = validate_calls(
        make_df("indicator_calls", calls), str(tmp_path / "screened")
    ).read("refused")
    expected, active_collections = replay_calls_sequentially(
        calls, {row.call_id for row in rejected_df.collect()}
    )
    assert {status for _, status, _ in expected.values()} == {200, 201, 400, 404}

    replayed_df = replay_calls(make_df("indicator_calls", calls), store)
    assert to_multiset(replayed_df) == to_multiset(
        (call_id, *result) for call_id, result in expected.items()
    )
    assert dict(rows(store.list().select("indicator", "id"))) == {
        code: collection_id for code, (collection_id, _) in active_collections.items()
    }
    stored_entries = set(
        rows(store.tables.read("entries").select("id", "year", "country"))
    )
    assert stored_entries == {
        (collection_id, *entry)
        for collection_id, entries in active_collections.values()
        for entry in entries
    }
    assert store.tables.snapshot().properties["highest_id"] == sum(
        status == 201 for _, status, _ in expected.values()
    )


def test_series_is_stored_only_after_all_pages_arrive(spark, tmp_path):
    def make_page(
        landing_id: int, fetch_id: int, code: str | None, page_number: int
    ) -> tuple:
        records = f'[{{"date":"2015","value":0}},{{"date":"2015","value":{10 * fetch_id + page_number}}}]'
        return (
            landing_id,
            fetch_id,
            datetime(2020, 3, 2),
            code,
            f'[{{"page":{page_number},"pages":2}},{records}]',
        )

    store = CollectionStore.open(spark, str(tmp_path))
    landed_pages = [
        make_page(1, 1, "X", 2),
        make_page(2, 2, "X", 1),
        make_page(3, 3, None, 1),
    ]
    store.import_pages(make_df("indicator_pages", landed_pages))
    rejected = [
        (1, "X", "incomplete"),
        (2, "X", "incomplete"),
        (3, None, "invalid_code"),
    ]
    assert store.list().isEmpty() and to_multiset(
        store.tables.read("rejected_fetches")
    ) == to_multiset(rejected)

    versions = set()
    for _ in range(2):
        store.import_pages(
            make_df("indicator_pages", [*landed_pages, make_page(4, 1, "X", 1)])
        )
        versions.add(store.tables.snapshot().version)
    assert len(versions) == 1 and to_multiset(
        store.tables.read("rejected_fetches")
    ) == to_multiset(rejected[1:])
    assert to_multiset(
        store.observations().select("id", "page", "pos", "value")
    ) == to_multiset([(1, 1, 1, 11.0), (1, 2, 3, 12.0)])

    requests = [
        ("list", None, None, None),
        ("get", 1, None, None),
        ("get", 2, None, None),
        ("value", 1, 2015, None),
    ]
    requests += [
        ("rank", 1, 2015, "+1"),
        ("rank", 1, 2015, "0"),
        ("rank", 1, 2016, "0"),
    ]
    schema = "call_id bigint, verb string, id bigint, obs_year int, top_spec string, country string, sort_spec string"
    results_df = answer_requests(
        str(tmp_path),
        make_df(schema, [(n, *request) for n, request in enumerate(requests)]),
    )
    assert sorted(
        rows(results_df.select("call_id", "status", "position", "value"))
    ) == [
        (0, 200, 1, None),
        (1, 200, 1, 11.0),
        (1, 200, 2, 12.0),
        (2, 404, 0, None),
        (3, 404, 0, None),
        (4, 200, 1, 12.0),
        (5, 400, 0, None),
        (6, 404, 0, None),
    ]
    assert versions == {store.tables.snapshot().version}
