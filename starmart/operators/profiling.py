"""Table and column profiling, and table comparison."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampNTZType, TimestampType

from starmart.functions.numbers import zero_if_null, zero_fill_columns
from starmart.functions.text import quoted_name
from starmart.operators.reshape import union_with_label, unpivot
from starmart.sources.frames import create_dataframe


def summarise_tables(
    tables: Mapping[str, DataFrame],
    measures_fn: Callable[[DataFrame], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per table with its `table_name` and the aggregates from `measures_fn`."""
    summaries = {
        name: table.groupBy().agg(
            *(expr.alias(alias) for alias, expr in measures_fn(table).items())
        )
        for name, table in tables.items()
    }
    return union_with_label(summaries, "table_name")


def size_measures(table: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for a table's row, column and null counts."""
    non_null_count = sum(F.count(quoted_name(name)) for name in table.columns)
    return {
        "row_count": F.count("*"),
        "column_count": F.lit(len(table.columns)),
        "null_values": F.count("*") * len(table.columns) - non_null_count,
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: null, distinct and duplicate counts, and min and max as strings.

    A `count_distinct` per column would replicate each full-width row once per column. Instead,
    the table is unpivoted into narrow rows and all columns are deduplicated in a single shuffle.
    """
    names = [quoted_name(name) for name in df.columns]
    summaries = [
        F.struct(
            F.lit(position).alias("place"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled"),
            _as_text(F.min(name), field.dataType).alias("min_value"),
            _as_text(F.max(name), field.dataType).alias("max_value"),
        )
        for position, (name, field) in enumerate(zip(names, df.schema, strict=True))
    ]
    distinct_counts_df = _unpivot_cells(df).distinct().groupBy("place").count()
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .join(distinct_counts_df, "place", "left")
        .select(
            "column_name",
            "row_count",
            (F.col("row_count") - F.col("filled")).alias("null_count"),
            zero_if_null("count").alias("distinct_count"),
            (F.col("filled") - zero_if_null("count")).alias("duplicate_count"),
            "min_value",
            "max_value",
        )
    )


def profile_padding(df: DataFrame) -> DataFrame:
    """Return one row per string column with counts of padded, blank and distinct trimmed values.

    Only U+0020 counts as a space. Values are grouped first, so each distinct one is trimmed once.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    value = F.col("value")
    conditions = {
        "value_count": F.lit(True),
        "leading_count": value.startswith(" "),
        "trailing_count": value.endswith(" "),
        "blank_count": F.trim(value) == "",
    }
    measures = {
        name: F.sum(F.when(condition, F.col("count")))
        for name, condition in conditions.items()
    } | {
        "distinct_values": F.count("*"),
        "distinct_left_trimmed": F.count_distinct(F.ltrim(value)),
        "distinct_right_trimmed": F.count_distinct(F.rtrim(value)),
        "distinct_trimmed": F.count_distinct(F.trim(value)),
    }
    profile_df = (
        unpivot(df, [], list(map(quoted_name, string_cols)), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    columns_df = create_dataframe(
        df.sparkSession, [(name,) for name in string_cols], "column_name string"
    )
    return columns_df.join(profile_df, "column_name", "left").select(
        "column_name", *zero_fill_columns(*measures)
    )


def table_difference(
    left: DataFrame, right: DataFrame, side_labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return rows that occur more often in one table than the other, with `side` and `surplus`.

    The comparison is null-safe. Summing +1 for left rows and -1 for right rows finds differences
    in both directions in a single shuffle, with duplicate rows aggregated before it.
    """
    columns = [quoted_name(name) for name in left.columns]
    signed_df = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    count_diff = F.col("_balance")
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .where(count_diff != 0)
        .select(
            F.when(count_diff > 0, side_labels[0])
            .otherwise(side_labels[1])
            .alias("side"),
            *columns,
            F.abs(count_diff).alias("surplus"),
        )
    )


def compare_tables(original_df: DataFrame, copy_df: DataFrame) -> tuple[int, int]:
    """Return the copy's row count and the number of rows that differ between the tables.

    Tables with the same row count and checksum (a sum of 64-bit row hashes) are assumed equal,
    which avoids a shuffle. Only tables that differ are compared row by row.
    """
    columns = [F.col(quoted_name(name)) for name in original_df.columns]
    # Spark's hash functions skip nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    measures = {"rows": F.count("*"), "checksum": F.sum(row_hash.cast("decimal(28,0)"))}
    summaries = summarise_tables(
        {"original": original_df, "copy": copy_df}, lambda _: measures
    ).collect()
    fingerprints = {row.table_name: (row.rows, row.checksum) for row in summaries}
    if fingerprints["original"] == fingerprints["copy"]:
        return fingerprints["copy"][0], 0
    mismatch_count = (
        table_difference(original_df, copy_df)
        .agg(zero_if_null(F.sum("surplus")))
        .first()[0]
    )
    return fingerprints["copy"][0], mismatch_count


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-null cell: its column index (`place`) and a value column per type."""
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))

    def build_cell(position: int, field: StructField) -> Column:
        value = F.col(quoted_name(field.name))
        typed_values = [
            (value if dtype == field.dataType else F.lit(None).cast(dtype)).alias(
                f"slot_{index}"
            )
            for index, dtype in enumerate(dtypes)
        ]
        return F.when(
            value.isNotNull(), F.struct(F.lit(position).alias("place"), *typed_values)
        )

    cells = F.array(
        *(build_cell(position, field) for position, field in enumerate(df.schema))
    )
    return df.select(F.inline(cells)).dropna(subset="place")


def _as_text(value: Column, value_type: DataType) -> Column:
    text = value.cast("string")
    if isinstance(value_type, TimestampNTZType | TimestampType):
        return F.substring_index(text, ".", 1)
    return text
