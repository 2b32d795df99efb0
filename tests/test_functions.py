"""Test column functions on hand-picked edge cases."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    format_day_first,
    format_iso_timestamp,
    extract_leading_year,
    parse_date,
)
from tallyhouse.functions.numeric import int_percent, relative_change, rounded_ratio
from tallyhouse.functions.rules import exactly_one_non_null, within_max_length
from tallyhouse.functions.specs import (
    is_valid_sort_spec,
    parse_sort_spec,
    parse_top_spec,
    parse_top_spec_column,
)
from tests.support import make_df, rows, evaluate_expression


def test_rounded_ratio_rounds_exact_halves_away_from_zero():
    pairs = [
        (num, denom) for num in range(-45, 46) for denom in (-40, -8, 3, 8, 40, 200)
    ] + [(300, 3)]
    for num, denom, ratio in rows(
        make_df("a int, b int", pairs).select("a", "b", rounded_ratio("a", "b"))
    ):
        assert ratio == (Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_ratios_return_null_for_zero_or_null_denominator():
    ratios_df = make_df("a int, b int", [(1, 0), (1, None)]).select(
        rounded_ratio("a", "b"), int_percent("a", "b"), relative_change("a", "b")
    )
    assert rows(ratios_df) == [(None, None, None)] * 2


def test_int_percent_truncates():
    assert evaluate_expression(
        int_percent("x", F.lit(1000)), "int", [709, 710, 300, 299]
    ) == [70, 71, 30, 29]


def test_relative_change_treats_nan_as_missing():
    assert evaluate_expression(
        relative_change(F.lit(6.0), "x"), "double", [2.0, float("nan"), float("inf")]
    ) == [2.0, None, None]


def test_parse_date_uses_first_format_yielding_valid_date():
    cases = {
        "2015-03-04": date(2015, 3, 4),
        "03/04/2015": date(2015, 3, 4),
        "25/4/2015": date(2015, 4, 25),
        "29/02/2016": date(2016, 2, 29),
        "1500-03-01": date(1500, 3, 1),
    }
    invalid = ["29/02/2015", "2015-02-30", "0000-01-01", "2015-3-4", "1/2/15", "2015"]
    invalid += [" 2015-03-04", "2015-03-04\n", "", None]
    assert evaluate_expression(parse_date("x"), "string", [*cases, *invalid]) == [
        *cases.values(),
        *[None] * len(invalid),
    ]


def test_parse_date_accepts_custom_numeric_formats():
    formatted_date = format_day_first(parse_date("x", ["dd.MM.yyyy"]))
    assert evaluate_expression(
        formatted_date, "string", ["03.04.2015", "03x04x2015"]
    ) == ["03/04/2015", None]
    with pytest.raises(ValueError):
        parse_date("x", ["d MMM yyyy"])


def test_format_iso_timestamp_truncates_to_seconds_regardless_of_session_time_zone(
    configure,
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_timestamp = datetime(2020, 3, 8, 2, 30, 9, 999999)
    assert evaluate_expression(
        format_iso_timestamp("x"), "timestamp_ntz", [dst_gap_timestamp, None]
    ) == ["2020-03-08T02:30:09Z", None]


def test_extract_leading_year_requires_four_digits():
    labels = ["2014", "2014Q3", "20145", "201", " 2014", "+201", "n/a", None]
    assert evaluate_expression(extract_leading_year("x"), "string", labels) == [
        2014,
        2014,
        2014,
        None,
        None,
        None,
        None,
        None,
    ]


def test_top_spec_parsing_matches_between_python_and_spark():
    valid = {
        None: 0,
        "": 0,
        "1": 1,
        "+3": 3,
        "-2": -2,
        "007": 7,
        "-100": -100,
        "0" * 30 + "9": 9,
    }
    invalid = [
        "0",
        "-0",
        "101",
        "1000",
        "--1",
        "-xx",
        "xx",
        "+",
        " 5",
        "5\n",
        "2.5",
        "٣",
        "9" * 30,
    ]
    assert evaluate_expression(
        parse_top_spec_column("x"), "string", [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]
    assert {spec: parse_top_spec(spec) for spec in valid} == valid
    for spec in invalid:
        with pytest.raises(ValueError):
            parse_top_spec(spec)


def test_sort_spec_validation_matches_between_python_and_spark():
    keys = ("id", "id_2", "name")
    valid = [None, "", "id", "+id", "-name,id_2", "id,-id", ",".join(["id"] * 300)]
    invalid = [
        "+xx",
        "+xx, +",
        "+xx,+yy",
        "*id",
        "(id)",
        "=id",
        "id,",
        ",",
        "ID",
        " id",
        "--id",
        "idname",
        "id\n",
    ]
    assert evaluate_expression(
        is_valid_sort_spec("x", keys), "string", valid + invalid
    ) == [True] * len(valid) + [False] * len(invalid)
    assert [len(parse_sort_spec(spec, keys)) for spec in valid] == [
        0,
        0,
        1,
        1,
        2,
        2,
        300,
    ]
    for spec in invalid:
        with pytest.raises(ValueError):
            parse_sort_spec(spec, keys)


def test_rules_count_code_points_and_treat_empty_string_as_non_null():
    assert evaluate_expression(
        within_max_length("x", 2), "string", ["😀😀", "ab ", None]
    ) == [True, False, None]
    pairs_df = make_df("a string, b string", [("", None), (None, None), ("x", "y")])
    assert rows(pairs_df.select(exactly_one_non_null("a", "b"))) == [
        (True,),
        (False,),
        (False,),
    ]
