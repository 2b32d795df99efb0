"""Test decoding of serialized list cells against Python's own parsers. The corrupted cells are synthetic."""

from __future__ import annotations

import ast
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.records import (
    decode_field,
    decode_records,
    first_record_field,
    concat_sorted_field,
)
from tests.support import evaluate_expression

LITERAL_TOKENS = ["None", "True", "False", ",", "]", "}", "'", '"']
LITERAL_TOKENS += ["\\", "\\x41", ":\\N", "\x00", "\n", " ", "\U000e0001", "$1"]
texts = st.lists(st.sampled_from(LITERAL_TOKENS) | st.text(max_size=3), max_size=6).map(
    "".join
)
records = st.fixed_dictionaries(
    {},
    optional={
        "name": st.none() | texts,
        "id": st.none() | st.integers(-(2**63), 2**63 - 1),
        "flag": st.none() | st.booleans(),
        "other": texts | st.floats(allow_nan=False, allow_infinity=False),
    },
)


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.lists(st.lists(records, max_size=4), min_size=20, max_size=40))
def test_record_lists_round_trip_in_every_serialization_format(record_lists):
    serializers = (
        repr,
        ascii,
        json.dumps,
        lambda value: json.dumps(value, ensure_ascii=False, indent=1),
    )
    cells = [serialize(value) for value in record_lists for serialize in serializers]
    decoded = evaluate_expression(
        decode_records("x", "name string, id bigint, flag boolean"), "string", cells
    )
    expected = [
        [(item.get("name"), item.get("id"), item.get("flag")) for item in value]
        for value in record_lists
    ]
    assert decoded == [value for value in expected for _ in serializers]


@pytest.mark.filterwarnings("ignore:invalid escape sequence")
def test_handwritten_literals_match_literal_eval():
    cells = [
        r"[{'name': '\101\7\0018\a\v\b\f\d\/'}]",
        r"""[{'name': "\'\"\\x41\\\x41\U0001F600\U00000041"}]""",
        "[ {'name' : 'a,]' , } ,\n]",
        "[{'name': 'raw\ttab, joined \\\nline'}]",
        '[{"name": "None", "flag": None}]',
        """[{u'other': U"u'", u'name': u'caf\\xe9'}]""",
    ]
    expected = [[record["name"] for record in ast.literal_eval(cell)] for cell in cells]
    assert evaluate_expression(decode_field("x", "name"), "string", cells) == expected


def test_decodes_floats_without_leading_zero():
    cell = "[{'share': .5}, {'share': -.25e1, 'other': .1}, {'share': 0.75}]"
    assert evaluate_expression(
        decode_records("x", "share double")["share"], "string", [cell]
    ) == [[0.5, -2.5, 0.75]]


def test_truncated_or_malformed_cells_decode_to_null():
    valid_cell = "[{'name': 'a', 'id': None}]"
    truncated = [valid_cell[:length] for length in range(len(valid_cell))]
    malformed = [
        None,
        valid_cell + "]",
        valid_cell + valid_cell,
        valid_cell + " + []",
        "{'name': 'a'}",
        "[1]",
        "[None]",
        "[,]",
        "[{'name': 'a'} {'name': 'b'}]",
        "[{'name': null}]",
        '[{"name": null},]',
        "[{'name': Nonesuch}]",
        "[{'name': uNone}]",
        "[{'name': .}]",
        "[{'name': '\\x4'}]",
        "[{'name': print('never run')}]",
    ]
    assert set(
        evaluate_expression(
            decode_records("x", "name string"), "string", truncated + malformed
        )
    ) == {None}


def test_decodes_large_cell_without_truncation():
    cell = repr(
        [
            {"name": 'it\'s \\ "x"' * (5000 if index == 0 else 1), "photo": None}
            for index in range(20_000)
        ]
    )
    assert evaluate_expression(
        F.size(decode_records("x", "name string")), "string", [cell]
    ) == [20_000]


def test_concat_sorted_field_sorts_by_code_point_and_keeps_duplicate_and_empty_names():
    names = ["b", "😀", "B", None, "a", "", "b", "～"]
    cells = [repr([{"name": name} for name in names]), "[]", "[{}]", "["]
    concatenated = evaluate_expression(
        concat_sorted_field(decode_records("x", "name string"), "name"), "string", cells
    )
    assert concatenated == [",B,a,b,b,～,😀", "", "", None]


def test_first_record_field_ignores_later_records():
    cells = ["[{'name': 'a'}, {'name': 'b'}]", "[{}, {'name': 'b'}]", "[]"]
    assert evaluate_expression(
        first_record_field(decode_records("x", "name string"), "name"), "string", cells
    ) == ["a", None, None]
