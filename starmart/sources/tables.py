"""Read a job's input tables by name."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.runtime.folders import Folder
from starmart.sources.schemas import TABLE_SCHEMAS

# A directory containing `<table>.parquet` (a file or a directory of files) for each table, or any
# mapping from table name to DataFrame, such as a warehouse layer or a plain dict.
Source = str | Mapping[str, DataFrame]


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each built on first access and then memoized."""

    def __init__(self, names: Collection[str], build_fn: Callable[[str], DataFrame]):
        self._names = names
        self._plan = cache(build_fn)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._plan(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def table_path(source_dir: str, name: str) -> str:
    """Where a source folder keeps a table."""
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table with its declared schema to avoid schema inference."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source, name))


def read_with_inferred_schema(
    spark: SparkSession, source: Source, name: str
) -> DataFrame:
    """Read a source table with its actual schema, for jobs that must detect schema drift."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.parquet(table_path(source, name))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source table as a stream of existing and newly arriving files."""
    if not isinstance(source_dir, str):
        raise TypeError(f"A stream of {name} needs a source folder to watch")
    if f"{name}.parquet" not in Folder(spark, source_dir).names():
        raise FileNotFoundError(table_path(source_dir, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    pattern = table_path(source_dir, "{" + name + "}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
