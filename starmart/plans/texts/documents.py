"""Free-text search and length statistics. Both require a full scan of the text column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import mean
from starmart.functions.text import contains_ignore_case
from starmart.sources.tables import Source, read_table


def text_search(
    spark: SparkSession,
    source: Source,
    text_term: str = "data",
    source_term: str = "src7",
) -> DataFrame:
    """Return posts whose text or source contains the respective search term, ignoring case."""
    posts = read_table(spark, source, "documents").select(
        "doc_id",
        "lang",
        "source",
        contains_ignore_case("text", text_term).alias("in_text"),
        contains_ignore_case("source", source_term).alias("in_source"),
    )
    return posts.where(F.col("in_source") | F.col("in_text"))


def text_length_by_rating(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review count and average review length for each rating."""
    # Compute the length before the join to avoid shuffling the text column.
    length = F.length("text").alias("length")
    lengths = read_table(spark, source, "documents").select("doc_id", length)
    return (
        lengths.join(read_table(spark, source, "labels"), "doc_id")
        .groupBy(F.col("quality").alias("rating"))
        .agg(
            F.count("*").alias("review_count"),
            mean("length").alias("avg_review_length"),
        )
    )
