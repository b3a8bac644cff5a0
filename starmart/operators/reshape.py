"""Select columns by pattern, and pivot, unpivot, flatten and union DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starmart.functions import ColumnOrName, as_column
from starmart.functions.text import quoted_name


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression."""
    return [name for name in df.columns if re.search(pattern, name)]


def pivot(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    on: ColumnOrName,
    columns: Mapping[str, Any],
    agg_expr: Column,
) -> DataFrame:
    """Pivot to one row per group, computing `agg_expr` for each listed value of `on`.

    `columns` maps output column names to pivot values. Explicit values avoid an extra pass over
    the data and keep the schema stable across runs.
    """
    pivoted = (
        df.withColumn("_on", as_column(on))
        .groupBy(*by)
        .pivot("_on", [*columns.values()])
    )
    wide = pivoted.agg(agg_expr)
    return wide.toDF(*wide.columns[: len(by)], *columns)


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot `columns` into name/value rows, dropping null values."""
    return df.unpivot(list(ids), list(columns), name_col, value_col).where(
        F.col(value_col).isNotNull()
    )


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs into `parent_child` columns and serialize arrays and maps as JSON."""

    def flatten_field(column: Column, name: str, dtype: DataType) -> Iterator[Column]:
        if isinstance(dtype, StructType):
            for field in dtype:
                yield from flatten_field(
                    column[field.name], f"{name}_{field.name}", field.dataType
                )
        else:
            yield (
                F.to_json(column) if dtype.typeName() in ("array", "map") else column
            ).alias(name)

    roots = [
        (F.col(quoted_name(field.name)), field.name, field.dataType)
        for field in df.schema
    ]
    flat = df.select([leaf for root in roots for leaf in flatten_field(*root)])
    if len(set(flat.columns)) < len(flat.columns):
        raise ValueError(f"Flattening gives the same name twice: {flat.columns}")
    return flat


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending each one's mapping key as `label_col`."""
    labelled = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
