"""Test exact quantiles, ntiles and chart statistics against NumPy and single-partition Spark."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.distributions import box_stats, fit_line, histogram
from starmart.operators.quantiles import exact_quantiles, with_ntiles
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows


def test_quantiles_match_numpy_for_tied_single_value_and_null_key_groups(spark):
    rng = random.Random(5)
    groups = {
        "tied": [rng.choice([3.0, 3.0, rng.random() * 9]) for _ in range(500)],
        "single": [4.5],
        None: [float(rng.randint(-9, 9)) for _ in range(10)],
    }
    records = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    probabilities = {
        "least": 0,
        "tenth": 0.1,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1,
    }
    df = create_dataframe(spark, records, "name string, value double")
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, "value", probabilities, ["name"]), expected)


@pytest.mark.parametrize("count", [3, 5, 203])
def test_with_ntiles_matches_native_ntile(spark, count):
    rng = random.Random(count)
    records = [(row_id, rng.choice([1, 1, 2, None])) for row_id in range(count)]
    df = create_dataframe(spark, records, "id int, score int")
    scores = {"up": F.col("score"), "down": -F.col("score")}
    expected_columns = {
        name: F.ntile(5).over(Window.orderBy(score.asc_nulls_last(), "id"))
        for name, score in scores.items()
    }
    assert_same_rows(with_ntiles(df, scores, 5, "id"), df.withColumns(expected_columns))


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [Decimal(text) for text in ("-0.1001", "0.2", "0.3", "0.4", "0.7")]
    df = create_dataframe(
        spark, [("a", value) for value in values], "name string, v decimal(19,4)"
    )
    expected = [("a", 5, 0.2, 0.3, 0.4, Decimal("0.2000"), Decimal("0.7000"), 1)]
    assert_same_rows(box_stats(df, "name", "v"), expected)


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    df = create_dataframe(
        spark, [(-10.0,), (-0.5,), (0.0,), (20.0,), (None,)], "v double"
    )
    expected = [(1, -10, 0, 2), (2, 0, 10, 1), (3, 10, 20, 0)]
    assert_same_rows(histogram(df, "v", bins=3, width=10, start=-10), expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0.0, 1.0), (1.0, 3.0), (2.0, 5.0), (None, 9.0)], (3, 2.0, 1.0, 1.0)),
        ([(x / 7, 0.1) for x in range(30)], (30, 0.0, 0.1, 1.0)),
        ([(0.1, y / 7) for y in range(30)], (30, None, None, None)),
    ],
)
def test_fit_line_handles_regular_and_degenerate_inputs(spark, points, expected):
    df = create_dataframe(spark, points, "x double, y double")
    assert_same_rows(fit_line(df, "x", "y"), [expected])
