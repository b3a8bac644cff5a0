"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import uniform_hash, unwrap_rows
from starmart.operators.joins import lookup
from starmart.runtime.scratch import materialize
from starmart.runtime.session import get_shuffle_partitions
from starmart.runtime.sizes import has_known_size, input_bytes

Weights = Mapping[str | None, float] | DataFrame

BYTES_PER_RANGE = 128 << 20
# Sources with a higher repetition rate are repartitioned before their rows are replicated.
MAX_RATE_IN_PLACE = 16
COPIES_PER_RUN = 1_024

# At or above this count, Stirling's series gives the log factorial to double precision.
_STIRLING_THRESHOLD = 200


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Return `source, weight`, where the weight is the source's row count raised to `exponent`.

    An exponent of 1 preserves the original proportions, and 0 weights all sources equally.
    """
    return documents.groupBy("source").agg(
        F.pow(F.count("*"), exponent).alias("weight")
    )


def mix_sources(
    documents: DataFrame, weights: Weights, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle rows so that each `source` appears in proportion to its weight.

    The expected row count is `epochs` times that of the input. Each row's number of copies is
    Poisson-distributed, with its source's `repetition_rate` as the mean; `copy` is the zero-based
    copy index. The output is sorted by `shuffle_key` across and within partitions.

    `weights` is a mapping or a DataFrame of `source, weight`. Null is treated as a regular source.
    Sources without a positive weight are excluded, and weights of sources with no rows are
    ignored. Sampling is based on a hash of the seed, id and full text, null or not, so retries are
    deterministic and duplicate rows get the same number of copies. Empty input gives empty output.
    """
    if isinstance(weights, Mapping):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative")
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    rows = documents.select(
        _source_key(),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity"),
        F.struct("*").alias("row"),
    )
    rates = _compute_repetition_rates(documents, weights, epochs)
    num_partitions = _estimate_range_count(documents, epochs)
    is_high_rate = F.col("repetition_rate") > MAX_RATE_IN_PLACE
    copy_batches = _explode_copy_batches(rows, rates.where(~is_high_rate))
    if not rates.where(is_high_rate).isEmpty():
        high_rate_batches = _explode_copy_batches(rows, rates.where(is_high_rate))
        copy_batches = copy_batches.union(
            high_rate_batches.repartition(num_partitions, "identity", "first_copy")
        )
    last_copy = F.least(F.col("first_copy") + COPIES_PER_RUN, "copies") - 1
    replicated = copy_batches.withColumn(
        "copy", F.explode(F.sequence("first_copy", last_copy))
    )
    replicated = replicated.withColumn("shuffle_key", uniform_hash("identity", "copy"))

    extra_cols = {
        name: F.col(name) for name in ("copy", "repetition_rate", "shuffle_key")
    }
    # The keys are uniform, so equal-width ranges give a global sort without a sampling pass.
    return (
        unwrap_rows(replicated, **extra_cols)
        .repartitionById(
            num_partitions, F.floor(F.col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    Terms are computed in log space to avoid underflow for large means. Only terms within about
    nine standard deviations are summed, as the rest are negligible at double precision. `mean`
    must be positive.
    """

    def add_term(state: Column, count: Column) -> Column:
        total = state.total + F.exp(state.log_term)
        return F.struct(
            (state.log_term + F.log(mean / (count + 1))).alias("log_term"),
            total.alias("total"),
            (state.quantile + (total <= probability).cast("int")).alias("quantile"),
        )

    lower_bound = F.floor(mean - 9 * F.sqrt(mean))
    skips_tail = lower_bound >= _STIRLING_THRESHOLD
    first_count = F.when(skips_tail, lower_bound).otherwise(0)
    initial_state = F.struct(
        F.when(skips_tail, _log_poisson(lower_bound, mean))
        .otherwise(-mean)
        .alias("log_term"),
        F.lit(0.0).alias("total"),
        first_count.cast("int").alias("quantile"),
    )
    counts = F.sequence(first_count, F.ceil(mean + 9 * F.sqrt(mean) + 12))
    return F.aggregate(counts, initial_state, add_term).quantile


def _log_poisson(count: Column, mean: Column) -> Column:
    """Return the Poisson log probability of a large count, using Stirling's series."""
    correction = (
        F.log(2 * math.pi * count) / 2 + 1 / (12 * count) - 1 / (360 * F.pow(count, 3))
    )
    return count * F.log1p((mean - count) / count) - (mean - count) - correction


def _explode_copy_batches(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Sample `copies` for each row whose source has a rate and emit one row per batch of copies."""
    copies = poisson_quantile(uniform_hash("identity"), F.col("repetition_rate"))
    batch_starts = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_RUN))
    return (
        lookup(rows, rates, "source_key", "inner")
        .withColumn("copies", copies)
        .withColumn("first_copy", F.explode(F.when(F.col("copies") > 0, batch_starts)))
    )


def _estimate_range_count(documents: DataFrame, epochs: float) -> int:
    """Estimate the output partition count, with the shuffle partition count as the minimum."""
    expected_bytes = input_bytes(documents) * epochs if has_known_size(documents) else 0
    return max(
        math.ceil(expected_bytes / BYTES_PER_RANGE),
        get_shuffle_partitions(documents.sparkSession),
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _compute_repetition_rates(
    documents: DataFrame, weights: DataFrame, epochs: float
) -> DataFrame:
    sizes = documents.groupBy(_source_key()).agg(F.count("*").alias("size"))
    positive_weights = weights.where(F.col("weight") > 0)
    target_weights = positive_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(sizes.join(target_weights, "source_key", "left"))
    rows_per_weight = sources.agg(F.sum("size") / F.sum("weight")).first()[0] or 0.0
    rate = epochs * rows_per_weight * F.col("weight") / F.col("size")
    return sources.where(rate > 0).select("source_key", rate.alias("repetition_rate"))
