"""Top-N selection and pagination, globally or per group, without a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_measure_desc(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the default report order: measure descending, tie-breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows
    from each task.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row according to `order`."""
    return top_per_group(df, key, order, 1, "_position").drop("_position")


def paginate(
    df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of the sorted table, with each row's global row number in `position`.

    Each task keeps only its top `offset + limit` rows. To page through an entire table, number
    it once with `windows.with_running_aggregates` instead.
    """
    position = F.row_number().over(Window.orderBy(*order)) + offset
    return (
        df.orderBy(*order)
        .offset(offset)
        .limit(limit)
        .select(position.alias("position"), "*")
    )
