"""Distributed window functions for whole tables or huge groups, which Spark runs in one task.

`order` is always ascending with nulls last; negate a number to sort it descending. For
windows over small groups, or over days and months, use Spark's `Window` directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.functions.numbers import zero_if_null, integer_divide
from starmart.operators.joins import join_null_safe
from starmart.operators.ranges import split_into_ranges

ROWS_PER_CHUNK = 5_000


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    *,
    by: Sequence[str] = (),
    rank: str | None = None,
    dense_rank: str | None = None,
    sums: Mapping[str, ColumnOrName] | None = None,
    maxima: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add ranks and running sums or maxima within each `by` group, using the given column names.

    Tied rows get the same results, as in SQL's default window frame. With a unique `order`, the
    rank equals the row number.

    The window is evaluated within each range of the sort order. A first pass, which shuffles only
    one row per range, computes each range's carry-over from the preceding ranges. Unless ranks are
    requested, that pass reads only rows with a non-null value, such as the quotes in an as-of join.
    """
    sums, maxima = sums or {}, maxima or {}
    ranges = split_into_ranges(rows, by, order)
    is_tie_range = F.col("_range") % 2 == 1

    # Ties can be ranked without colocating them, so a range of ties keeps its input partitioning.
    salted = ranges.rows.withColumn(
        "_piece", F.when(is_tie_range, F.spark_partition_id())
    )
    sort_cols = [as_column(column).asc_nulls_last() for column in order]
    local_window = Window.partitionBy(*by, "_range", "_piece").orderBy(*sort_cols)
    cumulative_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {}
    range_aggs = {}
    carry_cols = {}
    output_cols = {}
    for name, rank_fn, count_expr in (
        (rank, F.rank, F.count("*")),
        (dense_rank, F.dense_rank, F.count_distinct("_key")),
    ):
        if name:
            local_cols[name] = rank_fn().over(local_window)
            range_aggs[name] = count_expr
            carry_cols[name] = F.sum(name).over(preceding_window)
            output_cols[name] = F.col(name) + zero_if_null(_carry_column_name(name))
    for values, agg_fn, merge_fn in (
        (sums, F.sum, _add_ignoring_nulls),
        (maxima, F.max, F.greatest),
    ):
        for name, value in values.items():
            local_cols[name] = F.when(~is_tie_range, agg_fn(value).over(local_window))
            range_aggs[name] = agg_fn(name)
            carry_cols[name] = F.when(
                is_tie_range, agg_fn(name).over(cumulative_window)
            ).otherwise(agg_fn(name).over(preceding_window))
            output_cols[name] = merge_fn(F.col(name), F.col(_carry_column_name(name)))

    input_cols = [
        as_column(value).alias(name) for name, value in {**sums, **maxima}.items()
    ]
    carry_input = ranges.rows.where(ranges.in_cut_group).select(
        *by, "_range", "_key", *input_cols
    )
    if not (rank or dense_rank):
        has_value = reduce(or_, (F.col(name).isNotNull() for name in range_aggs))
        carry_input = carry_input.where(has_value).unionByName(
            ranges.around_cuts(), allowMissingColumns=True
        )
    # At most three rows per range boundary, regardless of table size.
    carry_df = (
        carry_input.groupBy(*by, "_range")
        .agg(*(expr.alias(name) for name, expr in range_aggs.items()))
        .select(
            *by,
            "_range",
            *(
                expr.alias(_carry_column_name(name))
                for name, expr in carry_cols.items()
            ),
        )
    )
    windowed = salted.withColumns(local_cols)
    joined = join_null_safe(windowed, F.broadcast(carry_df), [*by, "_range"], "left")
    return joined.withColumns(output_cols).drop(
        "_key", "_range", "_piece", *map(_carry_column_name, output_cols)
    )


def with_sliding_window(
    rows: DataFrame,
    position: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    by: Sequence[str] = (),
    preceding: int = 0,
    following: int = 0,
) -> DataFrame:
    """Add window columns whose frames span at most `preceding` rows back and `following` ahead.

    `position` is a 1-based row number within each group, such as the rank from
    `with_running_aggregates`. Rows are partitioned into chunks of consecutive positions. Rows near
    a boundary are replicated to the adjacent chunk so that every frame is complete.
    """

    def get_chunk_id(offset: int) -> Column:
        return integer_divide(F.col(position) + offset, ROWS_PER_CHUNK)

    window = Window.partitionBy(*by, "_chunk").orderBy(position)
    return (
        rows.withColumn(
            "_chunk",
            F.explode(F.sequence(get_chunk_id(-following), get_chunk_id(preceding))),
        )
        .withColumns(dict(build_columns(window)))
        .where(F.col("_chunk") == get_chunk_id(0))
        .drop("_chunk")
    )


def global_aggregates(rows: DataFrame, **aggregates: Column) -> Column:
    """Return whole-table aggregates as a struct-valued scalar subquery, similar to `OVER ()`."""
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.agg(F.struct(*aliased)).scalar()


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _add_ignoring_nulls(left: Column, right: Column) -> Column:
    """Add two columns with SUM semantics: ignore nulls, and return null only if both are null."""
    return F.coalesce(left + right, left, right)
