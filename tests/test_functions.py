"""Tests for the column functions that parse and format numbers and normalize names."""

import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from seatwise.functions.numbers import (
    is_digits,
    lenient_number,
    plain_decimal,
    year_number,
)
from seatwise.functions.text import cleaned, qualifiers, stem
from tests.support import create_df, collect_tuples


def evaluate(spark, column_fn, cases, data_type="string") -> dict:
    return dict(
        collect_tuples(
            create_df(spark, zip(cases), f"value {data_type}").select(
                "value", column_fn(col("value"))
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_number_parses_only_finite_ascii_decimals(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "12": 12,
        "004": 4,
        " 7 ": 7,
        "\t7\r\n\x0b\x0c": 7,
        "3.5": 3.5,
        "-1": -1,
        "+.5": 0.5,
        "5.": 5,
    }
    valid_cases |= {
        "1e2": 100,
        "1E-2": 0.01,
        "999999999": 999_999_999,
        "9999999999": 9_999_999_999,
        "1e-999": 0,
    }
    # Synthetic, deliberately malformed numeric strings.
    invalid_inputs = [
        None,
        "",
        " ",
        "None",
        "nan",
        "NaN",
        "Infinity",
        "1e999",
        "5人",
        "10-12",
        "5d",
        "5f",
        "1_0",
        "１２",
    ]
    invalid_inputs += [
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        "1 2",
        "0x1p3",
        "\x007",
        "7\u3000",
        "9" * 400,
        "1" * 50_000 + "x",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, lenient_number, cases) == cases


def test_year_number_requires_exactly_four_ascii_digits(spark):
    cases = {"2024": 2024, "0999": 999}
    cases |= dict.fromkeys(
        [None, "", "224", "20245", "2024年", " 2024", "2024\n", "２０２４"]
    )
    assert evaluate(spark, year_number, cases) == cases


def test_is_digits_accepts_only_ascii_digits(spark):
    cases = {
        "007": True,
        "9" * 40: True,
        "": False,
        "-1": False,
        "1\n": False,
        "１": False,
        None: None,
    }
    assert evaluate(spark, is_digits, cases) == cases


def test_plain_decimal_returns_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [
        12.0,
        3.5,
        0.00005,
        -86568.0,
        1e7,
        1e22,
        2e23,
        1e23,
        0.1 + 0.2,
        2.0**53,
        2.0**-44,
        1.7976931348623157e308,
    ]
    values += [rng.randrange(1, 10**6) / rng.randrange(1, 10**12) for _ in range(3000)]
    values += [
        struct.unpack("d", struct.pack("q", rng.randrange(2**52, 2047 * 2**52)))[0]
        for _ in range(3000)
    ]
    expected = {
        value: format(Decimal(repr(value)).normalize(), "f") for value in values
    } | {0.0: "0", None: None}
    assert evaluate(spark, plain_decimal, expected, "double") == expected


def test_cleaned_trims_only_ascii_spaces(spark):
    cases = {
        " a b ": "a b",
        "\u3000a\t": "\u3000a\t",
        "none": "none",
        " None ": None,
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, cleaned, cases) == cases


def test_qualifiers_are_extracted_from_innermost_parentheses(spark):
    cases = {"a(x)(y)": ["x", "y"], "a(x(y))": ["y"], "a（ x )(x）": ["x"]}
    cases |= {"a(x": [], "a( )": [], "a)x(": [], None: None}
    assert evaluate(spark, qualifiers, cases) == cases


def test_stem_strips_qualifiers_and_whitespace(spark):
    cases = {
        " 会 计\u3000(中外)学": "会计",
        "英语（师范\n": "英语",
        "(x)": "",
        None: None,
    }
    assert evaluate(spark, stem, cases) == cases
