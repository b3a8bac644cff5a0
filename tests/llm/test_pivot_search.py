import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import pivot_search
from starmart.llm.pivot_search import quantize, top_k_search
from starmart.llm.queries import nearest_embeddings
from starmart.sources.frames import create_dataframe
from starmart.specs import load_spec_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

INT64_MAX = 2**63 - 1


def table(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force(rows, queries, k):
    def filter_valid(records):
        return [
            (i, v)
            for i, v in records
            if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(queries):
        scored = sorted(
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), INT64_MAX),
                    -INT64_MAX,
                ),
                vec_id,
            )
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = 1_000 * np.eye(8, dtype=int)
    points = centroids[np.arange(count) % 8] + rng.integers(-30, 30, (count, 8))
    return list(enumerate(points.tolist()))


def test_matches_brute_force_with_ties_duplicates_and_edge_cases(spark):
    edge_cases = [
        [0] * 8,
        [],
        [5],
        [-900] * 11,
        None,
        [1, None],
        [2**30 + 1] * 4,
        [-(2**62)] * 8,
    ]
    rows = [
        *make_clustered_vectors(400),
        *((1_000 + i, [700, 700, 0, 0, 0, 0, 0, 0]) for i in range(200)),
        *enumerate(edge_cases, 2_000),
        (None, [9_999] * 8),
        *[(3_000, [0, 0, 1_100])] * 2,
    ]
    queries = [*rows[:600:23], *enumerate(edge_cases, 2_000), (4_000, [-3, 1] * 9)]
    actual = top_k_search(
        table(spark, rows),
        table(spark, queries),
        5,
        shard_size=64,
        annulus_size=8,
        sample_size=99,
    )
    assert_same_rows(actual, list(brute_force(rows, queries, 5)))


def test_search_prunes_shards_for_clustered_vectors(spark, monkeypatch):
    probes_per_shard = []
    original_probe_shards = pivot_search.probe_shards

    def probe_shards_spy(index, probes, *args):
        probes_per_shard.append(
            probes.count() / index.select("shard").distinct().count()
        )
        return original_probe_shards(index, probes, *args)

    monkeypatch.setattr(pivot_search, "probe_shards", probe_shards_spy)
    rows = make_clustered_vectors(6_000)
    actual = top_k_search(
        table(spark, rows), table(spark, rows[:16]), 3, annulus_size=16
    )
    assert_same_rows(actual, list(brute_force(rows, rows[:16], 3)))
    assert probes_per_shard[-1] < 16 / 2


@pytest.mark.parametrize("rows", [[], [(1, [2, 2]), (2, [-3, -1])], [(1, []), (2, [])]])
def test_fewer_than_k_candidates(spark, rows):
    actual = top_k_search(table(spark, rows), table(spark, rows), 5)
    assert_same_rows(actual, list(brute_force(rows, rows, 5)))


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.001],), ([math.nan],), ([-math.inf],), ([1.0, None],), (None,)]
    rows.append(([3e38],))
    vectors = spark.createDataFrame(rows, "x array<float>").select(
        quantize(F.col("x"), 256)
    )
    assert [row[0] for row in vectors.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [INT64_MAX],
    ]


def test_nearest_embeddings_match_reference_sql(spark, sample_source):
    actual = nearest_embeddings(spark, sample_source)
    assert_matches_sql(actual, load_spec_sql("nearest_embeddings"), sample_source)
