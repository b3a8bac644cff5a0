"""Register tables and views in the Spark catalog so that SQL and BI tools can query them.

Names must be qualified and quoted, as returned by `Layer.qualified`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.functions.text import quote_identifiers, sql_literal
from starmart.runtime.sizes import input_bytes

HELPER_SEPARATOR = "__"
_BUCKET_BYTES = 128 * 1024 * 1024
# A single task sorts each bucket, and rows can be tens of times larger in memory than on disk.
_BUCKET_ROWS = 500_000


@dataclass(frozen=True)
class Layout:
    """Partitioning and bucketing specification for a table."""

    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    def sized_for(self, rows: DataFrame) -> Layout:
        """Return a layout with enough buckets for the data and all cores, up to Spark's limit."""
        if not self.bucket_by:
            return self
        spark = rows.sparkSession
        target_buckets = max(
            input_bytes(rows) // _BUCKET_BYTES,
            math.ceil(rows.count() / _BUCKET_ROWS),
            spark.sparkContext.defaultParallelism,
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return replace(self, buckets=min(target_buckets, max_buckets))

    def unsized(self) -> Layout:
        """Return a copy with the bucket count unset, so that the next write recomputes it."""
        return replace(self, buckets=0)

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return rows.repartition(self.buckets, *self.bucket_by)


DEFAULT_LAYOUT = Layout()


def write_files(rows: DataFrame, name: str, path: str, layout: Layout) -> None:
    """Write the Parquet files for the table `name` to a new folder."""
    if not layout.bucket_by:
        rows.write.partitionBy(*layout.partition_by).parquet(path)
        return
    # Bucketed writes require a catalog table, so register one temporarily.
    spark = rows.sparkSession
    pending_table = helper_name(name, "pending")
    unregister(spark, pending_table)
    (
        layout.in_buckets(rows)
        .write.bucketBy(layout.buckets, *layout.bucket_by)
        .sortBy(*layout.bucket_by)
        .saveAsTable(
            pending_table, "parquet", partitionBy=list(layout.partition_by), path=path
        )
    )
    unregister(spark, pending_table)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Register `name` as an external table over existing Parquet files."""
    definition = f"({schema.toDDL()}) USING parquet LOCATION {sql_literal(path)}"
    if layout.partition_by:
        definition += f" PARTITIONED BY ({quote_identifiers(layout.partition_by)})"
    if keys := quote_identifiers(layout.bucket_by):
        definition += (
            f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout.buckets} BUCKETS"
        )
    if _matches_definition(spark, name, definition):
        spark.catalog.refreshTable(name)
        return
    definition += f" COMMENT '{_fingerprint(definition)}'"
    if not layout.partition_by:
        unregister(spark, name)
        spark.sql(f"CREATE TABLE {name} {definition}")
        return
    # A table appears empty until its partitions are recovered, so build it under a temporary name.
    pending_table = helper_name(name, "pending")
    unregister(spark, pending_table)
    spark.sql(f"CREATE TABLE {pending_table} {definition}")
    spark.catalog.recoverPartitions(pending_table)
    unregister(spark, name)
    spark.sql(f"ALTER TABLE {pending_table} RENAME TO {name}")


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register `name` as a view. It is resolved at query time, so it reflects table reloads."""
    if not _matches_definition(spark, name, query):
        unregister(spark, name)
        spark.sql(f"CREATE VIEW {name} COMMENT '{_fingerprint(query)}' AS {query}")


def unregister(spark: SparkSession, name: str) -> None:
    """Drop a view or external table if it exists, leaving data files intact."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind not in ("VIEW", "EXTERNAL"):
        raise ValueError(
            f"{name} is a {kind.lower()} table; dropping it would delete its files"
        )
    spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def helper_name(name: str, suffix: str) -> str:
    """Return the name of an internal helper table for the table `name`."""
    return f"{name.removesuffix('`')}{HELPER_SEPARATOR}{suffix}`"


def _matches_definition(spark: SparkSession, name: str, definition: str) -> bool:
    """Return whether the catalog entry's comment matches the fingerprint of `definition`."""
    if not spark.catalog.tableExists(name):
        return False
    return spark.catalog.getTable(name).description == _fingerprint(definition)


def _fingerprint(definition: str) -> str:
    return f"starmart {sha256(definition.encode()).hexdigest()[:16]}"
