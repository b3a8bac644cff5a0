"""Queries that apply each operator to a full corpus table with production settings.

`source` is a directory containing `documents`, `labels`, `pages` and `embeddings` as Parquet
tables, or a mapping from those names to DataFrames.
"""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import quality
from starmart.llm.backoff import compute_backoff_scores
from starmart.llm.byte_cnn import Network
from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.main_text import with_main_text
from starmart.llm.mixing import mix_sources, compute_temperature_weights
from starmart.llm.packing import pack_documents
from starmart.llm.pivot_search import quantize, top_k_search
from starmart.llm.rows import to_hex, text_or_empty
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.spotsigs import group_similar_documents
from starmart.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from starmart.sources.tables import Source, read_with_inferred_schema

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top `k` inner product matches for every 50th embedding, quantized to 1/256."""
    vectors = read_with_inferred_schema(spark, source, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0), k)


def near_copy_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_with_inferred_schema(spark, source, "documents")
    )
    return groups.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = pack_for_training(
        read_with_inferred_schema(spark, source, "documents"), tokenizer_dir
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("token_ids")
    return pieces.withColumn("token_ids", checksum).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by a rule or from rule-labelled examples."""
    return classify_urls(
        read_with_inferred_schema(spark, source, "pages"), URL_RULES
    ).select("page_id", "host", "path", "rule", "verdict", "ratio", "block_probability")


def spot_signature_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the first document in its SpotSigs similarity group."""
    return group_similar_documents(
        read_with_inferred_schema(spark, source, "documents")
    )


def mixed_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents in training order, upsampled or downsampled so no source dominates."""
    return mix_for_training(read_with_inferred_schema(spark, source, "documents"))


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_with_inferred_schema(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def fluency_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return compute_backoff_scores(read_with_inferred_schema(spark, source, "documents"))


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out."""
    documents = read_with_inferred_schema(spark, source, "documents")
    model = fit_quality_model(
        documents, read_with_inferred_schema(spark, source, "labels")
    )
    return quality.with_quality_score(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def line_dedup_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the number of duplicate lines dropped per document and a hash of the remainder."""
    documents = read_with_inferred_schema(spark, source, "documents").select(
        "doc_id", "text"
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> Network:
    """Train on 80% of the labels, holding out the rest for evaluation."""
    return quality.train_quality_model(documents, labels.where(~_is_held_out()))


def mix_for_training(documents: DataFrame) -> DataFrame:
    """Build one epoch, weighting each source by the square root of its size."""
    return mix_sources(documents, compute_temperature_weights(documents, exponent=0.5))


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the vocabulary in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return pack_documents(documents, path, SEQUENCE_TOKENS, END_TOKEN)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _compute_checksums(token_ids: pa.Array) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    offsets = token_ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
