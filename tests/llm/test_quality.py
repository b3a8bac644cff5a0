import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import byte_cnn
from starmart.llm.quality import (
    filter_by_quality_score,
    train_quality_model,
    with_quality_score,
)
from starmart.llm.queries import fit_quality_model, quality_scores
from starmart.sources.frames import create_dataframe
from tests.llm.corpus import make_documents, edge_case_texts, prose

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, words):
    """Generate low-quality text by appending symbols to each word or repeating it."""
    tokens = prose(seed, words).split()
    return " ".join(
        f"{token}$$$" if seed % 2 else " ".join([token] * 6) for token in tokens
    )


@pytest.fixture(scope="module")
def model():
    texts = [(prose if seed % 3 else junk)(seed, 40).encode() for seed in range(300)]
    return byte_cnn.train(texts, (np.arange(300) % 3 > 0).astype(float), steps=120)


@pytest.fixture
def examples(monkeypatch):
    """Stub out training so that it returns the training examples instead of a model."""
    monkeypatch.setattr(
        byte_cnn, "train", lambda texts, labels: list(zip(texts, labels))
    )


def test_predicts_held_out_sample_labels(spark, sample_source):
    labels = spark.read.parquet(f"{sample_source}/labels.parquet")
    rows = quality_scores(spark, sample_source).join(labels, "doc_id", "left").collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for quality in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0


def test_held_out_labels_are_excluded_from_training(spark, examples):
    documents = make_documents(spark, [(n, str(n)) for n in range(50)])
    training_examples = fit_quality_model(
        documents, create_dataframe(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA)
    )
    expected = [text for n in range(50) if zlib.crc32(text := str(n).encode()) % 5]
    assert sorted(text for text, _ in training_examples) == sorted(expected)


def test_handles_conflicting_null_and_unmatched_labels(spark, examples):
    documents = make_documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    labels = create_dataframe(
        spark, [(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (7, 1)], LABEL_SCHEMA
    )
    assert sorted(train_quality_model(documents, labels)) == [(b"", 0.0), (b"a", 0.5)]


@pytest.mark.parametrize("bound", [{"max_examples": 12}, {"max_bytes": 1_250}])
def test_training_sample_respects_size_limits(spark, examples, bound):
    documents = make_documents(spark, [(n % 50, f"{n:100}") for n in range(400)])
    labels = create_dataframe(spark, [(n, n % 2) for n in range(50)], LABEL_SCHEMA)
    assert len(train_quality_model(documents, labels, **bound)) == 12


def test_training_bounds_bytes_read_with_very_long_example(monkeypatch):
    bytes_read = []
    original_gradients = byte_cnn.Network.gradients

    def gradients_spy(network, texts, *args):
        bytes_read.extend(map(len, texts))
        return original_gradients(network, texts, *args)

    monkeypatch.setattr(byte_cnn.Network, "gradients", gradients_spy)
    byte_cnn.train(
        [b"short", b"long " * 200_000], np.array([1.0, 0.0]), max_bytes_read=2_000_000
    )
    assert 0 < sum(bytes_read) <= 4_000_000


@pytest.mark.parametrize("length", [100, 64 << 10, 1 << 20])
def test_training_runs_all_steps_regardless_of_text_length(monkeypatch, length):
    lengths_per_batch = []

    def gradients_stub(network, texts, *args):
        lengths_per_batch.append(set(map(len, texts)))
        return byte_cnn.Network(*map(np.zeros_like, network))

    monkeypatch.setattr(byte_cnn.Network, "gradients", gradients_stub)
    byte_cnn.train([b"x" * length] * 24, np.arange(24) % 2.0)
    assert lengths_per_batch == [{length}] * 400


def test_warns_when_read_limit_stops_training_early():
    with pytest.warns(UserWarning, match="only 1 of 400 steps"):
        byte_cnn.train([b"one", b"other"], np.array([1.0, 0.0]), max_bytes_read=1)


def test_score_defaults_to_one_half_without_training_data(spark, no_documents):
    model = train_quality_model(no_documents, create_dataframe(spark, [], LABEL_SCHEMA))
    assert list(model.probabilities([b"", b"anything"])) == [0.5, 0.5]
    assert with_quality_score(no_documents, model).collect() == []


def test_score_is_independent_of_other_rows(spark, model):
    scored = with_quality_score(
        make_documents(spark, edge_case_texts()), model
    ).collect()
    assert len(scored) == len(edge_case_texts())
    for row in scored:
        assert row.score == pytest.approx(
            model.probabilities([(row.text or "").encode()])[0]
        )


def test_scoring_does_not_truncate_long_text(model):
    prefix = prose(1, 3_000)
    suffixes = (prose(2, 30_000), junk(3, 30_000))
    clean_score, junk_score = model.probabilities(
        [f"{prefix} {suffix}".encode() for suffix in suffixes]
    )
    assert clean_score > 0.9 and junk_score < 0.3


def test_filter_returns_clean_rows_unchanged(spark, model):
    rows = [
        (seed, (prose if seed % 3 else junk)(seed, 60)) for seed in range(1_000, 1_060)
    ]
    documents = make_documents(spark, rows).withColumn("score", F.lit("mine"))
    clean_rows = {row for row in documents.collect() if row.doc_id % 3}
    assert set(filter_by_quality_score(documents, model).collect()) == clean_rows


def test_gradients_match_finite_differences(model):
    rng = random.Random(0)
    texts = [b"", junk(2, 9).encode(), rng.randbytes(300)]
    labels = np.array([0.0, 1.0, 0.5])
    np_rng = np.random.default_rng(0)
    network = byte_cnn.Network(*(np_rng.normal(0, 0.2, param.shape) for param in model))

    def compute_loss(net):
        probs = net.probabilities(texts)
        return -(labels @ np.log(probs) + (1 - labels) @ np.log(1 - probs))

    for name, gradient in (
        network.gradients(texts, labels, np.ones(3))._asdict().items()
    ):
        delta = np_rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
