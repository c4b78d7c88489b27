"""Test column expressions with ANSI mode enabled and disabled."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmill.functions import dates
from barmill.functions.numbers import (
    clip,
    is_finite_positive,
    percent_change,
    round_cents,
)
from barmill.session import session_settings
from tests.support import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in create_df(spark, schema, rows).select(expression).collect()
        ]

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_round_cents_matches_numpy_on_ties(evaluate):
    half_cents = (np.arange(-2000, 2000) + 0.5) / 100
    assert (
        evaluate(round_cents("x"), "x double", half_cents)
        == half_cents.round(2).tolist()
    )


def test_round_cents_normalizes_negative_zero_and_preserves_infinity(evaluate):
    zero, infinite, null = evaluate(
        round_cents("x"), "x double", [-0.001, -math.inf, None]
    )
    assert (str(zero), infinite, null) == ("0.0", -math.inf, None)


def test_percent_change_edge_cases(evaluate):
    pairs = [
        (3.0, 2.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (0.0, 0.0),
        (1.0, None),
        (1.0, math.inf),
    ]
    schema = "a double, b double"
    expected = [50.0, math.inf, -math.inf, None, None, None]
    assert evaluate(percent_change("a", "b"), schema, pairs) == expected
    assert (
        evaluate(percent_change("a", "b", True), schema, pairs) == [50.0] + [None] * 5
    )


def test_is_finite_positive_and_clip(evaluate):
    numbers = [1.0, 0.0, -1.0, math.inf, math.nan]
    assert (
        evaluate(is_finite_positive("x"), "x double", numbers) == [True] + [False] * 4
    )
    clipped = evaluate(clip(F.col("x"), 0.0, 1.0), "x double", [-1.0, 0.5, 2.0, None])
    assert clipped == [0.0, 0.5, 1.0, None]


def test_try_parse_date_requires_valid_date_in_strict_format(evaluate):
    invalid_dates = [
        "2022-02-30",
        "2022-2-03",
        "2022-02-3 ",
        "2022-02-03\n",
        "0000-01-01",
        "2022",
        "",
        None,
    ]
    parsed = evaluate(
        dates.try_parse_date("x"), "x string", ["2020-02-29", *invalid_dates]
    )
    assert parsed == [date(2020, 2, 29)] + [None] * len(invalid_dates)


def test_try_parse_date_prefix_ignores_trailing_text(evaluate):
    parsed = evaluate(
        dates.try_parse_date_prefix("x"), "x string", ["2022-02-03_x/y", " 2022-02-03"]
    )
    assert parsed == [date(2022, 2, 3), None]


def test_is_valid_time_requires_strict_hh_mm_format(evaluate):
    times = ["00:00", "23:59", "24:00", "9:05", "10:05:00", "10:60", "10:05\n"]
    assert (
        evaluate(dates.is_valid_time("x"), "x string", times)
        == [True] * 2 + [False] * 5
    )


def test_try_parse_timestamp_is_timezone_naive(evaluate):
    texts = [
        "2022-03-27 02:30:00",
        "2022-03-27",
        "2022-03-27T02:30:00",
        "2022-03-27 02:30",
    ]
    expected = [datetime(2022, 3, 27, 2, 30), datetime(2022, 3, 27), None, None]
    assert evaluate(dates.try_parse_timestamp("x"), "x string", texts) == expected


def test_seconds_between_ignores_dst_and_rounds_down(evaluate):
    start = dates.timestamp_at_minute(F.lit("2022-03-27"), F.lit(150))
    end_times = [
        datetime(2022, 3, 27, 3, 30),
        datetime(2022, 3, 27, 2, 29, 59, 999_999),
    ]
    assert evaluate(
        dates.seconds_between(start, "x"), "x timestamp_ntz", end_times
    ) == [3600, -1]


def test_date_range_is_empty_for_reversed_or_null_bounds(evaluate):
    start_date = date(2022, 2, 28)
    end_date = date(2022, 3, 1)
    ranges = [(start_date, end_date), (end_date, start_date), (None, start_date)]
    actual = evaluate(
        dates.date_range(F.col("a"), F.col("b")), "a date, b date", ranges
    )
    assert actual == [[start_date, end_date], [], []]
