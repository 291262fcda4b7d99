"""Test parsing and formatting against Python equivalents. The malformed strings are synthetic."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest

from closewatch import Thresholds, Windows
from closewatch.functions import formatting, parsing
from closewatch.functions.rounding import round_two_decimals
from closewatch.functions.signals import trend, zone
from closewatch.functions.tickers import market, tidy_identifier
from tests.builders import make_df


def evaluate_column(spark, column, inputs, sql_type="string", input_col="x"):
    """Evaluate `column` on each input and return a dict mapping inputs to results."""
    df = make_df(spark, {input_col: sql_type}, [(value,) for value in inputs])
    return dict(df.select(input_col, column).collect())


def generate_number_like_strings() -> set[str]:
    rng = Random(3)
    parts = (
        ["", "", "+", "-", " "],
        [
            "",
            "0",
            "12",
            "0012",
            "99999999",
            "9223372036854775807",
            "9223372036854775808",
        ],
        [
            "",
            ".",
            ".0",
            ".005",
            ".995",
            ".00499999999999999999999",
            "." + "0" * 45 + "1",
            ",5",
        ],
        [
            "",
            "",
            "e0",
            "E1",
            "e-1",
            "e+3",
            "e-19",
            "e46",
            "e-400",
            "e400",
            "e",
            "f",
            "\n",
        ],
    )
    return {"".join(map(rng.choice, parts)) for _ in range(6000)} | {
        "1" + "0" * 400,
        "NaN",
        "٣",
    }


def parse_fraction(text: str) -> Fraction | None:
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return Fraction(text) if is_number and math.isfinite(float(text)) else None


def test_parse_amount_rounds_exact_decimal_value_half_up(spark):
    actual = evaluate_column(
        spark,
        parsing.parse_amount("x", "decimal(10,2)"),
        generate_number_like_strings(),
    )
    for text, amount in actual.items():
        exact = parse_fraction(text)
        is_valid = exact is not None and abs(exact) < Fraction("99999999.995")
        expected = (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if is_valid else None
        )
        assert amount == expected, text


def test_parse_integer_rejects_fractional_and_out_of_range_values(spark):
    actual = evaluate_column(
        spark, parsing.parse_integer("x", "bigint"), generate_number_like_strings()
    )
    for text, number in actual.items():
        exact = parse_fraction(text)
        is_valid = (
            exact is not None and exact.denominator == 1 and -(2**63) <= exact < 2**63
        )
        assert number == (exact if is_valid else None), text


def test_parses_extreme_exponents_without_expanding_them(spark):
    tiny = "1e-99999999999"
    huge = "1e2147483647"
    zero = "0e99999999999"
    amounts = evaluate_column(
        spark, parsing.parse_amount("x", "decimal(10,2)"), [tiny, huge, zero]
    )
    assert amounts == {tiny: 0, huge: None, zero: 0}
    integers = evaluate_column(
        spark, parsing.parse_integer("x", "int"), [tiny, huge, zero]
    )
    assert integers == {tiny: None, huge: None, zero: 0}


CONVERSION_CASES = {
    parsing.session_date: {
        "2024-01-05 00:00:00+01:00": date(2024, 1, 5),
        "2024-01-05T23:59:00-11:00": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-1-5 00:00:00", "05/01/2024", "", None]),
    },
    parsing.parse_iso_date: {
        "2024-01-05": date(2024, 1, 5),
        **dict.fromkeys(["2024-01-05 00:00", "2024-01-05\n", "2024-01", "0000-01-01"]),
    },
    parsing.parse_day_first_date: {
        "05-01-2024": date(2024, 1, 5),
        "5-1-2024": date(2024, 1, 5),
        **dict.fromkeys(
            ["31-02-2024", "00-00-0000", "5-1-24", "2024-01-05", "005-01-2024"]
        ),
    },
    parsing.parse_time_of_day: {
        "9:05": "09:05:00",
        "09:05": "09:05:00",
        "9:05:30": "09:05:30",
        "23:59:59": "23:59:59",
        **dict.fromkeys(["24:00", "9:5", "09:60", "09:05:60", "009:05", "09:05:00.0"]),
    },
    market: {"AAA": "", "AAA.QA": "QA", "A.B.z ": "z ", "AAA.": ""},
    tidy_identifier: {" aaa.qa\N{NO-BREAK SPACE}": "AAA.QA", "é a\t": "é A\t"},
}


@pytest.mark.parametrize("function", CONVERSION_CASES)
def test_conversions(spark, function):
    assert (
        evaluate_column(spark, function("x"), CONVERSION_CASES[function])
        == CONVERSION_CASES[function]
    )


def test_format_one_decimal_matches_python(spark):
    numbers = [n / 100 for n in range(-200, 10_001)] + [
        7142.86,
        1e15 + 0.25,
        math.inf,
        -math.inf,
    ]
    formatted = evaluate_column(
        spark, formatting.format_one_decimal("x"), numbers, "double"
    )
    assert formatted == {number: f"{number:.1f}" for number in numbers}


def test_round_two_decimals_matches_decimal_half_up_at_and_near_ties(spark):
    rng = Random(4)
    half_cents = [*range(-500, 500), *rng.sample(range(-(10**10), 10**10), 2000)]
    inputs = [
        math.nextafter(n / 200, target)
        for n in half_cents
        for target in (-1e9, n / 200, 1e9)
    ]
    actual = evaluate_column(
        spark, round_two_decimals("x", "decimal(10,2)"), [*inputs, None], "double"
    )
    assert actual.pop(None) is None
    assert actual == {
        x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in inputs
    }


def test_zone_boundaries(spark):
    expected = {
        29.999: "oversold",
        30: "undervalued",
        40: None,
        70: None,
        70.004: "overbought",
    }
    assert evaluate_column(spark, zone(), expected, "double", "rsi") == expected
    custom_zones = evaluate_column(
        spark, zone(Thresholds(20, 25, 80)), [19, 22, 75], "double", "rsi"
    )
    assert custom_zones == {19: "oversold", 22: "undervalued", 75: None}


def test_nan_indicators_produce_no_signals(spark):
    schema = dict.fromkeys(Windows().columns, "double")
    df = make_df(
        spark, schema, [(math.nan, 1, math.nan), (1, math.nan, None), (1, 1, 50)]
    )
    assert set(df.select(zone(), trend()).collect()) == {(None, None)}


@pytest.mark.parametrize(
    "build",
    [
        lambda: Windows(rsi=0),
        lambda: Windows(short=10),
        lambda: Thresholds(oversold=50),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
