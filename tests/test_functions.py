"""Tests for row-level SQL expressions."""

import math
from datetime import date

import pytest

from termwise.functions import bands, bits, expressions, numeric
from termwise.functions.expressions import literal
from termwise.schema import PROGRAMS
from tests.support.awkward import QUOTED_PROGRAM


@pytest.fixture
def evaluate(spark):
    return lambda exprs: list(spark.range(1).selectExpr(*exprs).first())


def test_literals_round_trip(evaluate):
    originals = [QUOTED_PROGRAM, "", "a\nb\\n%_", 7, -0.1, 1e-300, 1 / 3]
    assert evaluate(map(literal, originals)) == originals


def test_categories_encode_and_decode(evaluate):
    assert evaluate(
        expressions.encode_category(text, PROGRAMS)
        for text in ["'Biology'", "'biology'"]
    ) == [3, None]
    decoded = evaluate(
        expressions.decode_category(code, PROGRAMS)
        for code in ["-4", "3", "99", "int(NULL)"]
    )
    assert decoded == ["Business", "Biology", "Undeclared", None]


def test_true_condition_names_ignores_null_conditions_and_sorts(evaluate):
    assert evaluate(
        [
            expressions.true_condition_names(
                {"z": "true", "m": "NULL", "a": "1 < 2", "b": "false"}
            )
        ]
    ) == [["a", "z"]]


def test_bit_packing_round_trips(spark):
    widths = {"low": 31, "flag": 1, "high": 31}
    fields_df = spark.range(1).selectExpr(
        "2147483647 AS low", "false AS flag", "2147483646 AS high"
    )
    packed_df = fields_df.selectExpr(f"{bits.pack_bits(widths)} AS word")
    assert tuple(
        packed_df.selectExpr(*bits.unpack_bits("word", widths).values()).first()
    ) == (2**31 - 1, 0, 2**31 - 2)


def test_ratios_handle_zero_denominator(evaluate):
    assert evaluate(
        [
            numeric.ratio("1", "0"),
            numeric.ratio_or_zero("1", "0"),
            numeric.ratio("1", "4"),
        ]
    ) == [None, 0, 0.25]


def test_rounding_returns_nearest_decimal_and_normalizes_negative_zero(evaluate):
    fraction, tiny, large = evaluate(
        numeric.round_half_even(literal(value), 9) for value in (-2 / 3, -1e-12, 4e10)
    )
    assert (fraction, large) == (-0.666666667, 4e10)
    assert math.copysign(1, tiny) == 1


def test_kolmogorov_tail_matches_series_expansion(evaluate):
    points = [0.2, 0.6, 0.999, 1.0, 1.7, 6.0]
    expected = [
        sum(2 * (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 500))
        for x in points
    ]
    assert evaluate(
        numeric.kolmogorov_tail(literal(x)) for x in points
    ) == pytest.approx(expected, rel=1e-12, abs=0)
    assert evaluate(
        numeric.kolmogorov_tail(x) for x in ["0D", "18.7D", "double(NULL)"]
    ) == [1, 0, None]


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        "timestamp'2024-02-29 23:59:59Z'",
        "timestamp'1969-12-31 23:59:59.5Z'",
    ]
    assert evaluate(map(numeric.utc_date, timestamps)) == [
        date(2024, 2, 29),
        date(1969, 12, 31),
    ]


def test_risk_at_threshold_maps_to_higher_category(evaluate):
    risks = ["0.29D", "0.3D", "0.59D", "0.6D", "double(NULL)"]
    assert evaluate(bands.risk_category(risk, "0.3D", "0.6D") for risk in risks) == [
        "low",
        "medium",
        "medium",
        "high",
        None,
    ]


def test_drift_status_thresholds(evaluate):
    statuses = evaluate(
        map(bands.drift_status, ["double(NULL)", "0.0999D", "0.1D", "0.2499D", "0.25D"])
    )
    assert statuses == [
        "insufficient_data",
        "stable",
        "moderate_shift",
        "moderate_shift",
        "significant_shift",
    ]


def test_data_splits_are_assigned_by_term_order(spark):
    splits = (
        spark.range(12, 16).toDF("term_order").selectExpr(bands.data_split()).collect()
    )
    assert [split for (split,) in splits] == [
        "train",
        "validation",
        "validation",
        "test",
    ]
