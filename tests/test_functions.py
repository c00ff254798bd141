"""Tests that compare column expressions with plain Python reference results."""

import itertools
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from patentloom.functions.dates import strict_date, week_start
from patentloom.functions.fields import split_fields
from patentloom.functions.ratios import growth_percent, percent, rounded_percent
from patentloom.functions.text import (
    WHITE_SPACE,
    folded,
    full_name,
    spelling_key,
    title_terms,
)
from tests.samples import create_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a single-column function on a list of values."""

    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, [(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def reference_split_fields(line: str) -> list[str | None] | None:
    """Split a TSV line character by character, returning None if it is empty or malformed."""
    if not line:
        return None
    fields, field, state = [], "", "start"
    for char in line + "\t":
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == "\t":
            fields.append(field or None)
            field, state = "", "start"
        elif char == '"' and state != "literal":
            state, field = "quoted", field + '"' * (state == "closed")
        elif state == "closed":
            return None
        else:
            state, field = "literal", field + char
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_on_all_short_lines(apply):
    lines = [
        "".join(line)
        for size in range(8)
        for line in itertools.product('a"\t', repeat=size)
    ]
    lines += ['"a"\n', '"a\n"', "\\\t\\", '"\U0001d400"\t\u2028', " "]
    assert apply(split_fields, lines) == [
        reference_split_fields(line) for line in lines
    ]


def test_very_long_lines_do_not_overflow_the_stack(apply):
    lines = ['"' + 'a""' * 100_000 + '"', "\t".join(['"a"'] * 50_000)]
    assert apply(split_fields, lines) == [['a"' * 100_000], ["a"] * 50_000]


def test_strict_date_returns_null_for_invalid_dates(apply):
    invalid = [
        "2019-02-29",
        "2018-6-9",
        "20180619",
        "2018-06-19 ",
        "2018-06-19T00",
        "0000-01-01",
        None,
    ]
    assert apply(strict_date, ["2020-02-29", *invalid]) == [date(2020, 2, 29)] + [
        None
    ] * len(invalid)


def test_strict_date_supports_custom_format(apply):
    parsed = apply(
        lambda col: strict_date(col, "MM/dd/yyyy"), ["06/19/2018", "2018-06-19"]
    )
    assert parsed == [date(2018, 6, 19), None]


def test_weeks_start_on_monday_in_any_time_zone(apply, settings):
    timestamps = [datetime(2026, 3, 8, 23, 59), datetime(2026, 3, 9)]
    with settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert apply(week_start, timestamps, "timestamp_ntz") == [
            date(2026, 3, 2),
            date(2026, 3, 9),
        ]


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_full_name_trims_only_outer_whitespace(spark):
    padded = (WHITE_SPACE + "Ann ", " Lee" + WHITE_SPACE)
    rows = [padded, (None, "Lee"), ("Ann", None), (None, None)]
    df = create_df(spark, rows, "first string, last string").select(
        full_name("first", "last")
    )
    assert [row[0] for row in df.collect()] == ["Ann   Lee", "Lee", "Ann", ""]


def test_spelling_key_normalizes_only_ascii(apply):
    names = ["A-1_b, Inc.\t", "Ä \u00a0B", "...", None]
    assert apply(spelling_key, names) == ["a1binc", "Ä\u00a0b", "", None]


def test_folded_names_ignore_case_accents_and_unicode_form(apply):
    names = [
        "van Öst",
        " VAN O\u0308ST\u3000",
        "J.",
        "\u0419",
        "\u0438\u0306",
        "-",
        None,
    ]
    assert apply(folded, names) == [
        "vanost",
        "vanost",
        "j",
        "\u0438",
        "\u0438",
        None,
        None,
    ]


def test_title_terms_are_distinct_ascii_tokens(apply):
    titles = ["Two-stage PUMP, a pump in 3Dprint", "\u212aelvin cafés", None]
    expected = [["two", "stage", "pump", "dprint"], ["elvin", "caf"], []]
    assert apply(title_terms, titles) == expected


@pytest.mark.parametrize(
    "to_even, mode", [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_percent_matches_decimal_rounding(spark, to_even, mode):
    cases = [
        (part, total)
        for total in (3, 32, 160, 20_000)
        for part in range(min(total, 300) + 1)
    ]
    percent_col = rounded_percent(F.col("part"), F.col("total"), halves_to_even=to_even)
    percent_df = create_df(spark, cases, "part long, total long").select(percent_col)
    actual = [row[0] for row in percent_df.collect()]
    exact = [Decimal(100 * part) / total for part, total in cases]
    assert actual == [float(value.quantize(Decimal("0.01"), mode)) for value in exact]


@pytest.mark.parametrize("ratio", [percent, rounded_percent, growth_percent])
def test_zero_denominator_returns_null(apply, ratio):
    assert apply(lambda total: ratio(F.lit(1), total), [0], "long") == [None]
