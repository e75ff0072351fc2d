"""Tests for text parsing and formatting. The malformed values are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pytest

from marketlens.functions import display, text
from marketlens.functions.literals import string
from marketlens.sources.tables import create_local_df

CASES = {
    text.parse_date: {
        " 2020-02-29 ": date(2020, 2, 29),
        **dict.fromkeys(
            ["2019-02-29", "2020-1-02", "2020-01-02T00", "2020-01-02\n", "20200102"]
        ),
        **dict.fromkeys(["0000-01-01", "２０２０-01-02", "", None]),
    },
    text.parse_number: {
        **{" 2.41 ": 2.41, "+2.41": 2.41, "3.9e+01": 39.0, "-.5": -0.5, "5.": 5.0},
        **dict.fromkeys(
            ["--", "NaN", "inf", "1e999", "1,024.50", "3.2万", "１２", "1d", "0x1p3"]
        ),
        **dict.fromkeys(["4.1e", ".", "", None]),
    },
    text.leading_number: {
        **{
            "12.5%": 12.5,
            "3,25": 3.0,
            "4.1e": 4.1,
            "1e2x": 100.0,
            "\t\u3000-.5倍": -0.5,
        },
        **dict.fromkeys(["¥8.10", "nan", "Infinity", "--", "１２", "", None], 0.0),
    },
    text.ticker_code: {
        **{"00700001.SH": "00700001", "07.A.SZ": "07", " 7.SH": " 7"},
        **dict.fromkeys(["7.sh", "7.SH ", ".SH", "7.XQ", "7", "", None]),
    },
    text.list_items: {
        "['a', 'b', 'a']": ["a", "b", "a"],
        "['1,200 万',\u3000'甲，乙'\xa0]\t": ["1", "200 万", "甲，乙"],
        '["it\'s [x]  y", ]\r': ['"its x  y"', ""],
        **dict.fromkeys(["[]", None], [""]),
    },
}


def evaluate(spark, function, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.selectExpr(function("value")).collect()]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsing(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases, "STRING"))) == cases


def test_string_literal_escapes_special_characters(spark):
    value = "it's \\' a \"test\"\n白"
    assert spark.range(1).selectExpr(string(value)).first()[0] == value


def test_two_decimals_rounds_exact_binary_value_half_up(spark):
    rng = random.Random(1)
    values = [
        1.005,
        8.125,
        -0.001,
        0.005,
        0.995,
        2.0**49 + 0.125,
        2.0**53,
        1e23,
        1.7e308,
        5e-324,
    ]
    values += [n / 1000 for n in range(-3000, 3000, 5)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-5, 40) for _ in range(1000)]
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        f"{Decimal(value).quantize(Decimal('0.01'), context=context):f}"
        for value in values
    ]
    assert evaluate(spark, display.two_decimals, values, "DOUBLE") == expected


def test_shortest_decimal_avoids_scientific_notation(spark):
    values = [7.0, 12.5, -0.1, 1e-7, 0.1 + 0.2, 12345678.9, 1e22, 1.5e-300]
    expected = [np.format_float_positional(value, trim="-") for value in values]
    assert evaluate(spark, display.shortest_decimal, values, "DOUBLE") == expected


def test_negative_zero_is_formatted_without_sign(spark):
    assert evaluate(spark, display.two_decimals, [-0.0], "DOUBLE") == ["0.00"]
    assert evaluate(spark, display.shortest_decimal, [-0.0], "DOUBLE") == ["0"]
