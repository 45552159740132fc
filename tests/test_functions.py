"""Tests for exact decimal division and KPI card label formatting."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.labels import (
    DOWN_COLOUR,
    NEUTRAL_COLOUR,
    UP_COLOUR,
    growth_colour,
    growth_text,
    format_compact_amount,
)
from tallyhouse.functions.money import percent, quotient


def evaluate(spark, pairs, *functions):
    """Apply two-argument column functions to pairs of amounts and return one result tuple per pair."""
    columns = [
        pa.array([text and Decimal(text) for text in operands], pa.decimal128(24, 4))
        for operands in zip(*pairs)
    ]
    df = spark.createDataFrame(pa.table(columns, ["a", "b"]))
    return [
        tuple(row)
        for row in df.select(
            [function(col("a"), col("b")) for function in functions]
        ).collect()
    ]


def round_to_hundredths(value):
    return (
        Decimal(
            math.floor(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
        )
        / 100
    )


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(2)
    pairs = [
        (
            str(rng.randrange(-(10**7), 10**7) / 1000),
            str(rng.choice([-8, 2, 3, 40, 0.0007])),
        )
        for _ in range(500)
    ]
    just_below_half = ("4999999999999999.9999", "1000000000000000000")
    pairs += [("0.01", "2"), ("-0.01", "2"), ("0", "5"), just_below_half]
    exact_quotients = [Fraction(a) / Fraction(b) for a, b in pairs]
    assert evaluate(spark, pairs, quotient, percent) == [
        (round_to_hundredths(value), round_to_hundredths(value * 100))
        for value in exact_quotients
    ]


def test_null_operand_or_zero_divisor_returns_null(spark):
    assert (
        evaluate(spark, [("1", "0"), ("1", None), (None, "1")], quotient)
        == [(None,)] * 3
    )


def test_decimal_overflow_raises(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        evaluate(spark, [("1000000000000000", "0.0001")], percent)


def test_amount_labels(spark):
    labels = {
        "123.4": "£123",
        "999.5": "£1000",
        "1000": "£1.0K",
        "-1250": "-£1.3K",
        "999999.99": "£1000.0K",
        "1195000": "£1.20M",
        "1234567890": "£1234.57M",
        "-0.4": "£0",
        "-0.5": "-£1",
        None: None,
    }
    actual = evaluate(
        spark,
        [(amount, None) for amount in labels],
        lambda amount, _: format_compact_amount(amount),
    )
    assert [label for (label,) in actual] == list(labels.values())


def test_growth_labels(spark):
    cases = {
        ("101.25", "100"): ("▲ 1.3% vs LY", UP_COLOUR),
        ("100", "100"): ("▲ 0.0% vs LY", UP_COLOUR),
        ("99.9999", "100"): ("▼ 0.0% vs LY", DOWN_COLOUR),
        ("-1000", "-5000"): ("▲ 80.0% vs LY", UP_COLOUR),
        (None, "100"): ("▼ 100.0% vs LY", DOWN_COLOUR),
        ("100", "0"): ("—", NEUTRAL_COLOUR),
        ("100", None): ("—", NEUTRAL_COLOUR),
    }
    assert evaluate(spark, list(cases), growth_text, growth_colour) == list(
        cases.values()
    )
