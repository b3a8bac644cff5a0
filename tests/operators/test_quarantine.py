"""Test that quarantining is exact under every join strategy and minimizes shuffling."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import joins, quarantine
from starmart.sources.frames import create_dataframe
from tests.plans import physical_plan, count_shuffles, written_plans


def test_quarantine_with_many_violations_shuffles_rows_once(spark, as_if_large):
    df = spark.range(330_000).withColumn("payload", F.rand(0))
    violations_df = quarantine.flag_violations(
        spark.range(0, 330_000, 3), ["id"], "odd one", quarantine.OWN
    )
    with written_plans(spark) as plans:
        splits = quarantine.quarantine_rows(df, ["id"], violations_df)
    assert count_shuffles("payload", [*plans, *map(physical_plan, splits)]) == 1
    counts = [
        split.agg(F.count("*"), F.count_if(F.col("id") % 3 == 0)).first()
        for split in splits
    ]
    assert counts == [(220_000, 0), (110_000, 110_000)]


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    splits = joins.split_by_bloom_filter(
        spark.range(50_000), spark.range(0, 50_000, 5), "id"
    )
    candidate_ids, unmatched_ids = (
        {row.id for row in split.collect()} for split in splits
    )
    assert candidate_ids >= set(range(0, 50_000, 5)) and len(candidate_ids) < 11_000
    assert unmatched_ids == set(range(50_000)) - candidate_ids


@pytest.mark.parametrize("words", [1, joins.MAX_FILTER_WORDS])
def test_bloom_filter_and_broadcast_quarantine_same_rows(spark, monkeypatch, words):
    keys = [(i // 3, i % 3) for i in range(600)] + [
        (0, 0),
        (1, 1),
        (None, 0),
        (2, None),
    ]
    df = create_dataframe(
        spark, [("x", *key) for key in keys], "note string, a int, b int"
    )
    violations = [
        (*key, "first", quarantine.INHERITED) for key in keys[::4] + keys[-2:]
    ]
    violations += [(*key, "second", quarantine.OWN) for key in keys[::20]]
    violations_df = create_dataframe(
        spark, violations, "a long, b long, rule string, cause string"
    )

    def run_quarantine():
        splits = quarantine.quarantine_rows(df, ["a", "b"], violations_df)
        return [(split.dtypes, sorted(split.collect(), key=repr)) for split in splits]

    expected = run_quarantine()
    monkeypatch.setattr(quarantine, "MAX_BROADCAST_FAULTS", 0)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    assert run_quarantine() == expected
