"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.line_dedup import drop_repeated_lines
from starmart.llm.quality import filter_by_quality_score
from starmart.llm.queries import fit_quality_model, mix_for_training, pack_for_training
from starmart.llm.rows import unwrap_rows
from starmart.llm.simhash import drop_near_duplicates
from starmart.runtime.scratch import materialize_result
from starmart.sources.tables import read_with_inferred_schema


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents. Null text is treated as empty."""
    model = fit_quality_model(docs, read_with_inferred_schema(spark, sf_dir, "labels"))
    return filter_by_quality_score(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document. Rows that become empty are retained."""
    cleaned = drop_repeated_lines(_wrap_rows(docs, "doc_id", "text"))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_rows(cleaned, text=F.col("text"), n_chars=n_chars)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents to the target source mix. Upsampled rows keep their ID."""
    return mix_for_training(_wrap_rows(docs, "doc_id", "text", "source")).select(
        "row.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into chunks and assign each a position in a training sequence."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing intermediate Parquet to shared storage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in a `row` struct to avoid output name clashes."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
