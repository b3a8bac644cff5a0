"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.runtime.folders import Folder

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-process session may lack one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_root(spark)).create_temporary_child(
        f"starmart-{label}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch files that this thread materialized inside the block.

    Write or collect results inside the block, as its DataFrames may be unreadable afterwards.
    Stored tables and exports are not affected.
    """
    with Folder(spark, get_shared_root(spark)).passing_child(
        "starmart-scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate `df` once by writing it to scratch Parquet files and reading them back.

    This truncates the lineage and freezes nondeterministic values. Unlike a cache, the files
    survive executor loss, allow column pruning on later reads, and give Spark an accurate size
    for choosing a join strategy. They are deleted when the enclosing `scratch_scope`, if any, exits.
    """
    return _write_and_reload(df, _create_stage_folder(df.sparkSession))


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate scratch files."""
    path = _create_stage_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), path)


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect table-level aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def _create_stage_folder(spark: SparkSession) -> str:
    parent = Folder(spark, _scope_folder.get() or get_shared_root(spark))
    return parent.create_temporary_child("starmart-stage")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
