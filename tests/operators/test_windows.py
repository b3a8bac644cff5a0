"""Test range-partitioned windows against Spark's native single-task windows."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import ranges, windows
from starmart.operators.ranges import split_into_ranges
from starmart.operators.windows import (
    global_aggregates,
    with_running_aggregates,
    with_sliding_window,
)
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows
from tests.plans import physical_plan


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    records = [
        (
            row_id,
            rng.choice(["hot"] * 6 + [None, "b", f"rare {row_id % 40}"]),
            rng.choice([7, 7, None, rng.randrange(60), rng.randrange(60)]),
            rng.choice([None, Decimal(rng.randint(-500, 500)) / 100]),
        )
        for row_id in range(600)
    ]
    return create_dataframe(
        spark, records, "id int, team string, score int, amount decimal(9,2)"
    )


@pytest.mark.parametrize("by", [[], ["team"]])
@pytest.mark.parametrize("order", [["score"], ["score", "id"]])
def test_running_aggregates_match_native_window(rows, by, order):
    window = Window.partitionBy(*by).orderBy(*map(F.asc_nulls_last, order))
    functions = (F.rank(), F.dense_rank(), F.sum("amount"), F.max("amount"))
    expected = rows.select("*", *(function.over(window) for function in functions))
    actual = with_running_aggregates(
        rows,
        order,
        by=by,
        rank="r",
        dense_rank="d",
        sums={"s": "amount"},
        maxima={"m": "amount"},
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("chunk", [1, 4, 5000])
def test_sliding_window_frames_span_chunk_boundaries(rows, monkeypatch, chunk):
    monkeypatch.setattr(windows, "ROWS_PER_CHUNK", chunk)

    def build_columns(window):
        return {
            "before": F.lag("amount", 3).over(window),
            "after": F.lead("amount", 2).over(window),
            "total": F.sum("amount").over(window.rowsBetween(-3, 2)),
        }

    ranked_df = with_running_aggregates(rows, ["id"], by=["team"], rank="place")
    actual = with_sliding_window(
        ranked_df, "place", build_columns, by=["team"], preceding=3, following=2
    )
    expected = rows.withColumns(build_columns(Window.partitionBy("team").orderBy("id")))
    assert_same_rows(actual.drop("place"), expected)


def test_skewed_value_gets_dedicated_range(spark):
    value = F.when(F.col("id") % 3 == 0, 4242).otherwise(F.col("id"))
    ranged_df = split_into_ranges(
        spark.range(90_000).select(value.alias("value")), [], ["value"]
    ).rows
    range_stats = (
        ranged_df.groupBy("_range")
        .agg(F.count("*"), F.count_distinct("value"))
        .collect()
    )
    assert all(
        distinct_count == 1
        for range_id, _, distinct_count in range_stats
        if range_id % 2
    )
    assert (
        max(row_count for range_id, row_count, _ in range_stats if not range_id % 2)
        < 6_000
    )


def test_global_aggregates_are_available_on_every_row(spark):
    df = spark.range(4)
    aggregates = global_aggregates(df, total=F.sum("id"))
    assert_same_rows(
        df.select(F.col("id") - aggregates["total"]), [(-6,), (-5,), (-4,), (-3,)]
    )


def test_many_range_boundaries_preserve_ranks_with_bounded_plan_size(
    spark, monkeypatch
):
    monkeypatch.setattr(ranges, "MIN_CUTS", 2_000)
    df = spark.range(20_000).withColumn("team", F.col("id") % 500)
    ranked_df = with_running_aggregates(df, ["id"], by=["team"], rank="place")
    assert len(physical_plan(ranked_df)) < 150 * ranges.MIN_CUTS
    assert ranked_df.where("place <> id DIV 500 + 1").isEmpty()
