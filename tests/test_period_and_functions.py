"""Tests for periods, exact arithmetic and date functions."""

import random
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import day, make_event, make_dataframe, utc_timestamp
from touchtally.functions.dates import utc_date
from touchtally.functions.exact import (
    rounded_percent,
    sample_stddev,
    to_cents,
    to_wide_decimal,
)
from touchtally.period import Period
from touchtally.scale.bounded import create_local_dataframe


def test_month_and_day_lookbacks_have_different_start_dates():
    assert Period.months_to(date(2025, 8, 31)).start == date(2024, 2, 29)
    assert Period.days_to(date(2025, 8, 31)).start == date(2024, 3, 1)


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError):
        Period(day(1), day(0))


def test_rounded_percent_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    tie_cases = [(numerator, 20_000) for numerator in range(-999, 1000, 2)]
    random_cases = [
        (rng.randint(-(10**11), 10**11), rng.choice([-1, 1]) * rng.randint(1, 10**12))
        for _ in range(999)
    ]
    fractions = create_local_dataframe(
        spark, [*tie_cases, *random_cases, (1, 0)], "part bigint, whole bigint"
    )
    for numerator, denominator, actual in fractions.select(
        "*", rounded_percent("part", "whole")
    ).collect():
        expected = (
            float(
                (Decimal(numerator * 100) / denominator).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
            if denominator
            else None
        )
        assert actual == expected


def test_to_cents_avoids_floating_point_error(spark):
    amounts = create_local_dataframe(
        spark, [(1.15,), (0.29,), (-4.35,), (98765432109.87,)], "revenue double"
    )
    assert [row[0] for row in amounts.select(to_cents("revenue")).collect()] == [
        115,
        29,
        -435,
        9876543210987,
    ]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    values = [10**13 + delta for delta in (1, 2, 4, 8)]
    sum_of_squares = F.sum(to_wide_decimal("x") * col("x"))
    result = create_local_dataframe(spark, zip(values), "x bigint").agg(
        sample_stddev(count("x"), F.sum("x"), sum_of_squares)
    )
    assert result.first()[0] == pytest.approx(statistics.stdev(values), rel=1e-14)


def test_utc_date_ignores_session_time_zone(spark):
    events = make_dataframe(
        spark,
        [make_event(1, event_time=utc_timestamp(0, hours)) for hours in (0, 23.99)],
        "outcome_events",
    )
    assert [row[0] for row in events.select(utc_date("event_time")).collect()] == [
        day(0),
        day(0),
    ]
