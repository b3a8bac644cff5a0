"""CSV, JSON and Parquet readers and writers, configured for lossless round trips.

Paths may be any URI that Spark can access, and readers also accept glob patterns. Writers create
a new directory and fail if it already exists; `storage.exports` adds overwrite support.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_dataframe

Schema = StructType | str

# Spark's default formats only have millisecond precision.
_MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
LOSSLESS_JSON_OPTIONS = {**_MICROSECOND_FORMATS, "ignoreNullFields": "false"}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with multiline records are not splittable across tasks, so cap their row counts.
_CSV_ROWS_PER_FILE = 1_000_000
_JSON_ROWS_PER_ARRAY = 50_000


def read_parquet(
    spark: SparkSession, pattern: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet files. `name=value` directories become columns that allow partition pruning."""
    return _load(spark.read.format("parquet"), pattern, schema)


def read_csv(
    spark: SparkSession,
    pattern: str,
    schema: Schema | None = None,
    *,
    infer_types: bool = True,
    separator: str = ",",
    line_end: str | None = None,
    records_span_lines: bool = True,
) -> DataFrame:
    """Read well-formed CSV files that share the same header.

    Without a schema, types are inferred, or read as strings if `infer_types` is false.
    A malformed record or mismatched header fails the read. For untrusted files, see
    `sources.csv_text`. Line endings are auto-detected unless `line_end` is set.

    Multiline parsing requires one task to read each whole file. If no quoted field contains a
    line break, pass `records_span_lines=False` so large files can be split across tasks.
    """
    reader = spark.read.format("csv").options(
        **_CSV_DIALECT,
        sep=separator,
        multiLine=records_span_lines,
        mode="FAILFAST",
        enforceSchema=False,
        inferSchema=infer_types,
        # Defaults to the NUL character, which would then be dropped before a quote.
        charToEscapeQuoteEscaping='"',
        # Use a sentinel that matches no real value, so only unquoted empty fields are null.
        nullValue=uuid4().hex,
    )
    return _load(
        reader.option("lineSep", line_end) if line_end else reader, pattern, schema
    )


def read_json(
    spark: SparkSession,
    pattern: str,
    schema: Schema | None = None,
    *,
    array: bool = False,
) -> DataFrame:
    """Read JSON Lines files or, if `array` is set, files that each contain one JSON array."""
    reader = spark.read.format("json").options(multiLine=array, mode="FAILFAST")
    return _load(reader, pattern, schema)


def read_text(
    spark: SparkSession, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Read text files into a `value` column, with one row per line."""
    reader = spark.read.format("text")
    return _load(
        reader.option("lineSep", line_end) if line_end else reader, pattern, None
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a `file_path` column. `df` must come directly from a file reader."""
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet files, in `name=value` partition directories if `partition_by` is given."""
    rows.write.partitionBy(*partition_by).parquet(folder)


def write_csv(rows: DataFrame, folder: str, separator: str = ",") -> None:
    """Write CSV files with headers. Nulls become empty fields and empty strings are quoted."""
    rows.write.options(
        **_CSV_DIALECT,
        **_MICROSECOND_FORMATS,
        sep=separator,
        lineSep="\n",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    ).csv(folder)


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write one JSON document per line, including null fields."""
    rows.write.options(**LOSSLESS_JSON_OPTIONS).json(folder)


def write_json_arrays(
    rows: DataFrame, folder: str, rows_per_file: int = _JSON_ROWS_PER_ARRAY
) -> None:
    """Write files that each contain one JSON array of at most `rows_per_file` rows.

    Reading the files in part-number order preserves the original row order.
    """
    indexed_df = materialize(
        rows.select(
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
            F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS).alias("document"),
        )
    )
    # IDs are consecutive within a partition, so a per-partition offset gives a global row index.
    stats = sorted(
        indexed_df.groupBy("task").agg(F.min("place"), F.count("*")).collect()
    )
    boundaries = [0, *accumulate(count for _, _, count in stats)]
    offsets = [
        (part_id, start - min_id)
        for (part_id, min_id, _), start in zip(stats, boundaries)
    ]
    offsets_df = create_dataframe(rows.sparkSession, offsets, "task int, shift bigint")
    if file_count := math.ceil(boundaries[-1] / rows_per_file):
        grouped = (
            indexed_df.join(offsets_df, "task")
            .withColumn("file_no", F.expr(f"int((place + shift) div {rows_per_file})"))
            .repartitionById(file_count, "file_no")
            .groupBy("file_no")
        )
    else:
        grouped = indexed_df.groupBy()
    documents = F.sort_array(F.collect_list(F.struct("place", "document")))["document"]
    arrays_df = grouped.agg(
        F.format_string("[%s]", F.array_join(documents, ",\n")).alias("array")
    )
    arrays_df.select("array").write.text(folder)


def _load(reader: DataFrameReader, pattern: str, schema: Schema | None) -> DataFrame:
    """Load a path or glob pattern; `root/**/name` matches file names recursively under `root`."""
    if schema is not None:
        reader = reader.schema(schema)
    root, recursive, file_glob = pattern.partition("/**/")
    if recursive:
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter=file_glob)
    return reader.load(root)
