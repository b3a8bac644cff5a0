"""Mitigate data skew with hot key detection and salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_divide
from starmart.runtime.session import get_shuffle_partitions
from starmart.runtime.sizes import input_bytes, plan_hash

MAX_HOT_KEYS = 256
# A key with fewer rows than this won't overload a task, regardless of its share of the data.
MIN_HOT_ROWS = 20_000
SAMPLE_FRACTION = 0.002

SALT_BUCKETS_PER_PARTITION = 16
IDS_PER_RUN = 50_000


def hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    A key is hot if it has at least half the rows of an average shuffle partition. Hot keys are
    detected from a sample and only affect how rows are routed, so false positives and negatives
    affect performance but not correctness. The predicate is never null and matches at most
    `MAX_HOT_KEYS` values per column. Detection is cached across joins of the same table on the
    same keys.
    """
    sample = _KeySample.of(rows.select(*keys))
    tasks = get_shuffle_partitions(rows.sparkSession)
    hot_keys = _find_hot_keys(sample, tasks, MIN_HOT_ROWS * SAMPLE_FRACTION)
    if not hot_keys:
        return None

    def is_hot(key: str) -> Column:
        values = {row[key] for row in hot_keys}
        non_null_match = F.col(key).isNotNull() & F.col(key).isin(
            sorted(values - {None})
        )
        return (
            non_null_match | F.col(key).isNull() if None in values else non_null_match
        )

    return reduce(and_, map(is_hot, keys))


@dataclass(frozen=True)
class _KeySample:
    """Sampled key columns, with the plan hash, schema and input size as their cache key."""

    rows: DataFrame = field(compare=False)
    identity: tuple[int, str, int]

    @classmethod
    def of(cls, keys_df: DataFrame) -> _KeySample:
        sampled = keys_df.sample(fraction=SAMPLE_FRACTION, seed=0)
        return cls(
            sampled,
            (plan_hash(sampled), sampled.schema.simpleString(), input_bytes(sampled)),
        )


@lru_cache(maxsize=64)
def _find_hot_keys(sample: _KeySample, tasks: int, min_sampled: float) -> list[Row]:
    counts = sample.rows.groupBy(*sample.rows.columns).agg(F.count("*").alias("_rows"))
    avg_rows_per_task = counts.agg(F.sum("_rows")).scalar() / tasks
    threshold = F.greatest(avg_rows_per_task / 2, F.lit(min_sampled))
    return (
        counts.where(F.col("_rows") >= threshold)
        .orderBy(F.desc("_rows"))
        .take(MAX_HOT_KEYS)
    )


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], id_col: str
) -> DataFrame:
    """Rebalance and sort rows so that a partitioned write produces few, large files per partition.

    Each partition is salted by ranges of consecutive IDs. Small partitions therefore stay intact,
    while skewed ones are spread over several tasks, which Spark splits further if still large.
    """
    salt = F.pmod(
        integer_divide(F.col(id_col), IDS_PER_RUN), F.lit(SALT_BUCKETS_PER_PARTITION)
    )
    rebalanced = rows.withColumn("_piece", salt).hint(
        "rebalance", *partition_by, "_piece"
    )
    return rebalanced.drop("_piece").sortWithinPartitions(*partition_by, id_col)
