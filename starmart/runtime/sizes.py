"""Estimate DataFrame sizes from query plan statistics, without executing the plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate, which ignores filters and multiplies join input sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's inputs, or a very large value if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def has_known_size(df: DataFrame) -> bool:
    """Return whether Spark has size statistics for every input, as it does for file sources."""
    return input_bytes(df) < df.sparkSession._jconf.defaultSizeInBytes()


def plan_hash(df: DataFrame) -> int:
    """Return the plan's semantic hash, which is equal for equivalent plans over the same files."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()
