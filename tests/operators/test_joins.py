"""Test lookup and as-of joins against native joins and a brute-force reference."""

import random

import pytest
from pyspark.sql import functions as F

from starmart.operators.asof import asof_join
from starmart.operators.joins import full_outer_lookup, is_small, lookup
from starmart.operators.skew import hot_key_filter
from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_dataframe
from tests.comparing import assert_same_rows
from tests.plans import physical_plan


@pytest.fixture(scope="module")
def sides(spark):
    keys = [1] * 40 + [None] * 20 + [99] * 20 + list(range(2, 30))
    df = create_dataframe(
        spark, [(key, i) for i, key in enumerate(keys)], "k int, n int"
    )
    lookup_rows = [(key, f"name {key}") for key in (None, *range(1, 20), 50)]
    return df, create_dataframe(spark, lookup_rows, "k int, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_with_hot_key_split_matches_native_join(sides, as_if_large, how):
    df, lookup_df = sides
    assert_same_rows(lookup(df, lookup_df, "k", how), df.join(lookup_df, "k", how))


def test_full_outer_lookup_matches_full_outer_join(sides, as_if_large):
    df, lookup_df = sides
    assert_same_rows(
        full_outer_lookup(df, lookup_df, "k"), df.join(lookup_df, "k", "full")
    )


def test_hot_key_filter_matches_only_skewed_keys(spark):
    uniform_df = spark.range(300_000)
    skewed_df = uniform_df.select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("id")
    )
    assert hot_key_filter(uniform_df, ["id"]) is None
    assert_same_rows(
        skewed_df.where(hot_key_filter(skewed_df, ["id"])).distinct(), [(-1,)]
    )


def test_hot_keys_are_cached_per_table_and_key(spark, monkeypatch):
    df = materialize(spark.range(300_000).selectExpr("id", "greatest(id, 100000) AS k"))
    assert hot_key_filter(df, ["id"]) is None
    assert hot_key_filter(df, ["k"]) is not None
    monkeypatch.setattr(
        type(df), "take", lambda *_: pytest.fail("The table was sampled again")
    )
    is_hot = hot_key_filter(df.withColumn("other", F.lit(1)), ["k"])
    assert df.where(is_hot).count() == 100_001


def test_is_small_can_measure_size_when_estimate_is_too_large(spark):
    large_df = spark.range(5_000_000)
    filtered_df = large_df.where(F.col("id") % 1_000_000 == 0)
    assert not is_small(filtered_df)
    assert is_small(filtered_df, measure=True)
    assert not is_small(large_df, measure=True)


@pytest.mark.parametrize("by", [[], ["k"]])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_asof_join_matches_brute_force(spark, by, how):
    rng = random.Random(11)
    keys = [1, 1, 1, 2, 3, None]
    times = [None, 20, 20, *range(40)]
    events = [
        (event_id, rng.choice(keys), rng.choice(times)) for event_id in range(300)
    ]
    quotes = [
        (rng.choice(keys), rng.choice(times), quote_id, rng.choice([None, quote_id]))
        for quote_id in range(60)
    ]
    expected = []
    for event_id, key, event_time in events:
        candidates = [
            quote
            for quote_key, *quote in quotes
            if None not in (event_time, quote[0]) and quote[0] <= event_time
            if not by or (key is not None and key == quote_key)
        ]
        if candidates or how == "left":
            expected.append(
                (event_id, key, event_time, *max(candidates, default=[None] * 3))
            )

    left = create_dataframe(spark, events, "id int, k int, at int")
    right = create_dataframe(spark, quotes, "k int, since int, quote int, price int")
    right = right if by else right.drop("k")
    actual = asof_join(left, right, "at", "since", by=by, tie_break=["quote"], how=how)
    assert_same_rows(actual, expected)


def test_asof_join_forward_fills_quotes_with_single_events_scan(spark):
    events_df = materialize(
        spark.range(2_000).selectExpr("id % 2 AS k", "id AS happened")
    )
    quotes_df = create_dataframe(
        spark, [(0, 0), (1, 0), (1, 1_500)], "k long, since long"
    )
    joined_df = asof_join(events_df, quotes_df, "happened", "since", by=["k"])
    assert physical_plan(joined_df).count("ReadSchema") == 1
    counts_df = joined_df.groupBy("k", "since").count()
    assert_same_rows(counts_df, [(0, 0, 1_000), (1, 0, 750), (1, 1_500, 250)])


def test_asof_join_rejects_ambiguous_columns(spark):
    with pytest.raises(ValueError, match="Both sides"):
        asof_join(spark.range(1), spark.range(1), "id", "id")
