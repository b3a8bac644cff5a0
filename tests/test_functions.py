"""Test column expressions on edge cases where Spark's built-ins differ from what jobs need."""

import hashlib
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.keys import PLACEHOLDER_KEY, nullable_key, surrogate_key
from starmart.functions.numbers import rounded_ratio
from starmart.functions.text import contains_ignore_case
from starmart.sources.frames import create_dataframe


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("places", [0, 1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = []
    for _ in range(300):
        divisor = rng.choice([-1, 1]) * rng.randint(1, 10**9)
        midpoint = (Decimal(rng.randint(-999, 999)) + Decimal("0.5")).scaleb(-places)
        offset = Decimal(rng.choice([-1, 0, 1, rng.randint(0, 10**12)])).scaleb(-6)
        pairs.append((midpoint * divisor + offset, divisor))
    df = create_dataframe(spark, pairs, "a decimal(38,6), b bigint")
    for a, b, actual in df.withColumn(
        "ratio", rounded_ratio("a", "b", places)
    ).collect():
        exact = Fraction(a) / b * 10**places
        rounded_magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert actual.scaleb(places) == (
            rounded_magnitude if exact > 0 else -rounded_magnitude
        )


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, rounded_ratio(F.lit(1), F.lit(0))) == (None,)


def test_surrogate_keys_hash_string_values_and_handle_nulls(spark):
    null_col = F.lit(None).cast("bigint")
    keys = (
        surrogate_key(F.lit(date(2012, 2, 29))),
        surrogate_key(null_col),
        nullable_key(null_col),
    )
    assert evaluate(spark, *keys) == (
        hashlib.md5(b"2012-02-29").hexdigest(),
        PLACEHOLDER_KEY,
        None,
    )


def test_composite_keys_do_not_collide_on_delimiters_or_nulls(spark):
    pairs = [("a-", "b"), ("a", "-b"), (None, "a"), ("a", None), ("a", "")]
    keys = evaluate(spark, *(surrogate_key(F.lit(a), F.lit(b)) for a, b in pairs))
    assert len(set(keys)) == len(pairs)


def test_calendar_arithmetic(spark):
    sunday = F.lit(date(2021, 1, 31))
    next_day = F.lit(date(2021, 2, 1))
    actual = evaluate(
        spark, dates.weekday_number(sunday), dates.calendar_month_diff(sunday, next_day)
    )
    assert actual == (0, 1)


def test_epoch_seconds_ignore_the_session_time_zone(spark):
    dst_gap_timestamp = datetime(2013, 3, 10, 2, 30)
    actual = evaluate(
        spark,
        dates.from_epoch_seconds(F.lit(1_362_882_600)),
        dates.to_epoch_seconds(dates.timestamp_ntz_literal(dst_gap_timestamp)),
        dates.to_epoch_seconds(
            dates.timestamp_ntz_literal(datetime(1969, 12, 31, 23, 59, 59, 750_000))
        ),
        dates.from_epoch_seconds(F.lit(2**62)),
    )
    assert actual == (dst_gap_timestamp, 1_362_882_600, Decimal("-0.25"), None)


def test_contains_ignore_case_matches_literally_and_ignores_only_ascii_case(spark):
    cases = [("C++ Rocks", "c++ r"), ("abc", "a.c"), ("É", "é"), (None, "a")]
    predicates = [
        contains_ignore_case(F.lit(text).cast("string"), term) for text, term in cases
    ]
    assert evaluate(spark, *predicates) == (True, False, False, False)
