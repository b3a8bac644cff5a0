"""Score documents for quality with a byte-level convolutional network."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import byte_cnn
from starmart.llm.rows import bounded_sample, text_or_empty
from starmart.llm.tasks import map_texts
from starmart.runtime.scratch import materialize

THRESHOLD = 0.3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_bytes: int = 24 << 20,
) -> byte_cnn.Network:
    """Train the network on the full text of a random sample of the labelled documents.

    `labels` has `doc_id` and `quality` (0 or 1). Null ids and labels are ignored, multiple labels
    for an id are averaged, and documents are deduplicated. Only the sample is collected to the
    driver: at most `max_examples` texts totalling at most `max_bytes`. With no training examples,
    the model scores every text 0.5.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = bounded_sample(materialize(doc_labels), max_examples, "doc_id")
    candidates = materialize(
        documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(F.xxhash64("text", "doc_id").alias("draw"), "text", "label")
        .withColumn("size", F.length("text"))
        .where(F.col("size") <= max_bytes)
        .dropDuplicates(["draw"])
    )
    within_byte_limit = (
        bounded_sample(candidates.select("draw", "size"), max_examples, "draw")
        .withColumn("size", F.sum("size").over(Window.orderBy("draw")))
        .where(F.col("size") <= max_bytes)
    )
    examples = sorted(
        candidates.join(F.broadcast(within_byte_limit), "draw", "semi").collect()
    )
    texts = [bytes(example.text) for example in examples]
    return byte_cnn.train(texts, np.array([example.label for example in examples]))


def with_quality_score(documents: DataFrame, model: byte_cnn.Network) -> DataFrame:
    """Add `score`, the probability of good quality, to every row without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null text is
    treated as empty.
    """
    text = text_or_empty().cast("binary")
    return documents.withColumn(
        "score", map_texts(partial(_score_texts, model), "double", text)
    )


def filter_by_quality_score(
    documents: DataFrame, model: byte_cnn.Network, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored = with_quality_score(
        documents.select("text", F.struct("*").alias("row")), model
    )
    return scored.where(F.col("score") >= threshold).select("row.*")


def _score_texts(model: byte_cnn.Network, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(texts.to_pylist()), pa.float64())
