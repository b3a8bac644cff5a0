import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing
from starmart.llm.mixing import mix_sources, poisson_quantile
from starmart.llm.queries import mixed_documents
from starmart.runtime.scratch import materialize
from starmart.runtime.sizes import input_bytes
from starmart.sources.frames import create_dataframe
from tests.llm.corpus import make_documents, edge_case_texts


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["web"] * 8_100 + ["books"] * 900 + [None] * 100 + ["spam"] * 900
    rows = [(doc_id, "the same text", source) for doc_id, source in enumerate(sources)]
    return create_dataframe(spark, rows, "doc_id long, text string, source string")


def test_poisson_sampling_matches_source_weights(documents):
    weights = {"web": 4, "books": 1, None: 5, "absent": 9}
    rows = mix_sources(documents, weights, epochs=2).collect()
    sizes = Counter(row.source for row in rows)
    assert sizes == pytest.approx(
        {"web": 8_000, "books": 2_000, None: 10_000}, rel=0.07
    )
    copy_counts = Counter(row.copy for row in rows if row.source == "web")
    mean = 8_000 / 8_100
    assert copy_counts[0] / 8_100 == pytest.approx(1 - math.exp(-mean), abs=0.02)
    assert copy_counts[1] / 8_100 == pytest.approx(
        1 - (1 + mean) * math.exp(-mean), abs=0.02
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_global_shuffle_order_depends_only_on_seed(documents):
    rows = mix_sources(documents, {"web": 1, "books": 1}).collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert 400 < sum(row.source == "books" for row in rows[:1_000]) < 600
    assert (
        rows == mix_sources(documents.repartition(5), {"web": 1, "books": 1}).collect()
    )
    assert rows[:9] != mix_sources(documents, {"web": 1, "books": 1}, seed=1).take(9)


def test_repartitioning_heavily_upsampled_source_preserves_rows(documents, monkeypatch):
    weights = {"web": 1, None: 1}
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 7)
    repartitioned_rows = mix_sources(documents, weights).collect()
    monkeypatch.undo()
    monkeypatch.setattr(mixing, "MAX_RATE_IN_PLACE", math.inf)
    assert repartitioned_rows == mix_sources(documents, weights).collect()


def test_partition_count_scales_with_output_size(documents, monkeypatch):
    materialized = materialize(documents)
    monkeypatch.setattr(mixing, "BYTES_PER_RANGE", input_bytes(materialized) / 16)
    mixed = mix_sources(materialized, {"web": 1}, epochs=2)
    assert mixed.select(F.spark_partition_id()).distinct().count() == 32


def test_production_weights_scale_with_square_root_of_source_size(spark, documents):
    sizes = (
        mixed_documents(spark, {"documents": documents})
        .groupBy("source")
        .count()
        .collect()
    )
    expected = {"web": 5_625, "books": 1_875, "spam": 1_875, None: 625}
    assert dict(sizes) == pytest.approx(expected, rel=0.12)


def test_poisson_quantile_inverts_cdf(spark):
    def poisson_cdf(count, mean):
        log_probs = (
            k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(count + 1)
        )
        return sum(map(math.exp, log_probs))

    means = (0.001, 1.0, 7.5, 81.0, 370.0, 380.0, 2_000.0, 90_000.5)
    cases = [(p, mean) for p in (1e-6, 0.3, 0.5, 0.999999) for mean in means]
    df = create_dataframe(spark, cases, "p double, mean double")
    for p, mean, count in df.select(
        "*", poisson_quantile(F.col("p"), F.col("mean"))
    ).collect():
        assert poisson_cdf(count - 1, mean) <= p < poisson_cdf(count, mean)


def test_edge_case_rows_are_copied_unchanged(spark):
    documents = make_documents(spark, edge_case_texts())
    mixed = mix_sources(documents, {None: 1, "web": 2, "books": 1}, epochs=15)
    assert mixed.columns == [
        *documents.columns,
        "copy",
        "repetition_rate",
        "shuffle_key",
    ]
    assert {row[:-3] for row in mixed.collect()} == set(map(tuple, documents.collect()))


def test_empty_input_and_non_positive_weights(no_documents, documents):
    assert mix_sources(no_documents, {"web": 1}).collect() == []
    assert mix_sources(documents, {"web": 0}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(documents, {"web": -1})
