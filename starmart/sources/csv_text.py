"""Parse untrusted CSV files with inconsistent column order, malformed lines or invalid values.

Spark's CSV reader maps columns by position and does not expose line numbers. These functions use
a DataFrame of lines instead (`folder`, `file_name`, `line_no`, `line_text`), parse each line
against its own file's header, and report which lines were rejected and why. Multiline fields are
not supported, so a single file can be processed in parallel across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructType

from starmart.functions.casts import parse_strict
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.runtime.scratch import materialize
from starmart.sources.files import read_text
from starmart.sources.schemas import CSV_FOLDER_SCHEMAS
from starmart.sources.tables import Source, read_table

FILE_KEY = ("folder", "file_name")

# Possessive quantifiers keep the regex engine from recursing on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_records(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Read the valid, typed records for one folder of the source's `csv_lines` table."""
    return valid_records(parse_folder(spark, source, folder))


def parse_folder(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Run `parse_lines` on one folder of the source's `csv_lines`, using its declared schema."""
    lines = read_table(spark, source, "csv_lines").where(F.col("folder") == folder)
    return parse_lines(lines, CSV_FOLDER_SCHEMAS[folder])


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse each data line into a typed `record`, with any error in `problem` (null if valid).

    A valid line has as many fields as its header, each either empty (null) or parseable as its
    column's type. Columns missing from the header are null.
    """
    columns = StructType.fromDDL(schema).fields
    positions = [
        F.array_position("names", column.name).cast("int") - 1 for column in columns
    ]
    layouts = _parse_headers(lines).select(
        *FILE_KEY, F.size("names").alias("width"), F.array(*positions).alias("places")
    )
    df = _split_data_lines(lines, layouts, "left")
    raw_values = [
        _unquote(F.get("fields", F.col("places")[i])) for i in range(len(columns))
    ]
    df = _with_column_evaluated_once(df, "texts", F.array(*raw_values))
    typed_values = [
        parse_strict(F.col("texts")[i], column.dataType).alias(column.name)
        for i, column in enumerate(columns)
    ]
    df = _with_column_evaluated_once(df, "record", F.struct(*typed_values))

    reject_reason = (
        F.when(F.col("width").isNull(), "no header")
        .when(F.col("line_text") == "", "empty line")
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") != F.col("width"), "wrong number of fields")
    )
    for i, column in enumerate(columns):
        parse_failed = (
            F.col("texts")[i].isNotNull() & F.col("record")[column.name].isNull()
        )
        reject_reason = reject_reason.when(parse_failed, f"bad {column.name}")
    return df.select(
        *FILE_KEY, "line_no", "line_text", "record", reject_reason.alias("problem")
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed records with their file name and line number."""
    return parsed.where(F.col("problem").isNull()).select(
        "file_name", "line_no", "record.*"
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their location, raw text and rejection reason."""
    return parsed.where(F.col("problem").isNotNull()).drop("record")


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    Inference uses every value of every well-formed line, without sampling.
    """
    headers = _parse_headers(lines)
    df = _split_data_lines(
        lines, headers.select(*FILE_KEY, F.size("names").alias("width")), "inner"
    )
    values = (
        df.where(F.size("fields") == F.col("width"))
        .select(*FILE_KEY, F.posexplode("fields").alias("place", "field"))
        .select(*FILE_KEY, "place", _unquote(F.col("field")).alias("text"))
    )
    dtype = F.when(F.col("text").isNull(), None)
    for candidate in (LongType(), DoubleType(), DateType()):
        is_parseable = parse_strict(F.col("text"), candidate).isNotNull()
        dtype = dtype.when(is_parseable, candidate.simpleString())
    counts = values.groupBy(
        *FILE_KEY, "place", dtype.otherwise("string").alias("kind")
    ).count()

    def all_types_in(*type_names: str) -> Column:
        return F.every(F.col("kind").isin(*type_names))

    column_names = headers.select(
        *FILE_KEY, F.posexplode("names").alias("place", "column_name")
    )
    return (
        column_names.unionByName(counts, allowMissingColumns=True)
        .groupBy(*FILE_KEY, (F.col("place") + 1).alias("position"))
        .agg(
            F.coalesce(F.max("column_name"), F.lit("")).alias("column_name"),
            F.when(all_types_in("bigint"), "bigint")
            .when(all_types_in("bigint", "double"), "double")
            .when(all_types_in("date"), "date")
            .otherwise("string")
            .alias("inferred_type"),
            F.sum(F.nvl2("kind", "count", F.lit(0))).alias("value_count"),
        )
    )


def read_lines(
    spark: SparkSession, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Read the text files matching a glob pattern into a DataFrame of numbered lines.

    `folder` is the name of the file's parent directory; together with `file_name` it must uniquely
    identify the file. Lines are numbered within each file split and offset by the line counts of
    the preceding splits, so a large file is never shuffled into a single task.
    """
    lines = materialize(_scan_splits(spark, pattern, line_end))
    file_window = Window.partitionBy("file_path").orderBy("split_start")
    split_offsets = (
        lines.groupBy("file_path", "split_start")
        .agg(F.count("*").alias("lines"), F.max("sequence").alias("last"))
        .select(
            "file_path",
            "split_start",
            *_folder_and_name(),
            (F.sum("lines").over(file_window) - F.col("last")).alias("shift"),
        )
    )
    return lines.join(
        broadcast_if_small(split_offsets), ["file_path", "split_start"]
    ).select(
        *FILE_KEY, (F.col("sequence") + F.col("shift")).alias("line_no"), "line_text"
    )


def count_file_rows(
    spark: SparkSession, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Return the header and non-empty data line count of each file matching a glob pattern."""
    stats = (
        _scan_splits(spark, pattern, line_end)
        .groupBy("file_path")
        .agg(
            F.min_by("line_text", F.struct("split_start", "sequence")).alias("header"),
            F.count_if(F.col("line_text") != "").alias("filled"),
        )
    )
    row_count = F.col("filled") - (F.col("header") != "").cast("int")
    return stats.select(
        "file_path", *_folder_and_name(), "header", row_count.alias("row_count")
    )


def _scan_splits(spark: SparkSession, pattern: str, line_end: str | None) -> DataFrame:
    """Read lines with their file path, split start and an ID that is consecutive per split."""
    return read_text(spark, pattern, line_end).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line_text"),
    )


def _folder_and_name() -> list[Column]:
    # Paths are percent-encoded, but "+" is literal and must not be decoded as a space.
    parts = F.split(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "/")
    return [
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
    ]


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Extract the column `names` of each file that starts with a valid header."""
    fields = _split_fields(F.col("line_text"))
    return lines.where((F.col("line_no") == 1) & fields.isNotNull()).select(
        *FILE_KEY, F.transform(fields, _unquote).alias("names")
    )


def _split_data_lines(lines: DataFrame, layouts: DataFrame, how: str) -> DataFrame:
    """Join each data line to its file's layout and split it into `fields`."""
    data_lines = lookup(
        lines.where(F.col("line_no") > 1), layouts, FILE_KEY, how, measure=True
    )
    return _with_column_evaluated_once(
        data_lines, "fields", _split_fields(F.col("line_text"))
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null if it is empty or badly quoted."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_VALID_LINE_PATTERN), raw_fields)
    )


def _unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, preventing Spark from inlining it into each filter that uses it."""
    return df.withColumn(name, F.explode(F.array(expr)))
