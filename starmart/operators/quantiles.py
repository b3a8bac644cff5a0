"""Exact medians, quantiles and NTILE buckets without a global sort.

Spark's exact `percentile` and `ntile` process a whole group in one task. This module counts rows
per range of the sort order and sorts only the ranges that contain a requested position.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, as_column
from starmart.functions.numbers import zero_if_null, integer_divide
from starmart.operators.joins import join_null_safe
from starmart.operators.ranges import key_part, sort_key, split_into_ranges


def order_statistics(
    df: DataFrame,
    order: Sequence[str],
    positions_fn: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
    table_rows: int | None = None,
) -> DataFrame:
    """Return the values of the `order` columns at the requested positions in each group.

    `positions_fn` takes the group's row count and returns named, 1-based positions in ascending
    order with nulls last. The result has one row per group and existing position, with the `by`
    columns, `row_count`, `position_name` and the `order` columns. Pass the total row count as
    `table_rows` to avoid an extra count.
    """
    ranges = split_into_ranges(df.select(*by, *order), by, order, table_rows)
    target_positions = positions_fn(F.col("row_count"))
    position_array = F.array(*target_positions.values())

    def contains_position(position: Column) -> Column:
        return (position - F.col("_before")).between(1, F.col("_size"))

    # At most three rows per range boundary, regardless of table size.
    group_window = Window.partitionBy(*by)
    range_sizes_df = (
        ranges.rows.where(ranges.in_cut_group)
        .groupBy(*by, "_range")
        .agg(F.count("*").alias("_size"))
        .withColumn("row_count", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size"),
        )
        .withColumn("_wanted", F.exists(position_array, contains_position))
    )

    # A group missing from range_sizes_df fits in one range, so it is small enough to sort in full.
    range_window = Window.partitionBy(*by, "_range")
    offset_in_range = F.sum("_size").over(range_window.orderBy("_key")) - F.col("_size")
    return (
        join_null_safe(
            ranges.rows, F.broadcast(range_sizes_df), [*by, "_range"], "left"
        )
        .where(F.coalesce("_wanted", F.lit(True)))
        .groupBy(*by, "_range", "row_count", "_before", "_key")
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "row_count", F.coalesce("row_count", F.sum("_size").over(range_window))
        )
        .withColumn("_before", zero_if_null("_before") + offset_in_range)
        .select("*", F.posexplode(position_array).alias("_index", "_position"))
        .where(contains_position(F.col("_position")))
        .select(
            *by,
            "row_count",
            F.lit(list(target_positions))[F.col("_index")].alias("position_name"),
            *(
                key_part(F.col("_key"), index).alias(name)
                for index, name in enumerate(order, len(by))
            ),
        )
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column per quantile, using linear interpolation.

    Nulls are ignored, and decimal input produces exact decimal results.
    """

    def get_position(row_count: Column, name: str) -> Column:
        return (row_count - 1) * F.lit(Decimal(str(probabilities[name]))) + 1

    def get_adjacent_positions(row_count: Column) -> dict[str, Column]:
        return {
            f"{name} {side}": round_fn(get_position(row_count, name))
            for name in probabilities
            for side, round_fn in (("below", F.floor), ("above", F.ceil))
        }

    def interpolate_quantile(name: str) -> Column:
        lower, upper = (
            F.max(F.when(F.col("position_name") == f"{name} {side}", F.col(value_col)))
            for side in ("below", "above")
        )
        return (
            lower + (upper - lower) * (get_position(F.max("row_count"), name) % 1)
        ).alias(name)

    order_stats_df = order_statistics(
        df.where(F.col(value_col).isNotNull()), [value_col], get_adjacent_positions, by
    )
    return order_stats_df.groupBy(*by).agg(*map(interpolate_quantile, probabilities))


def with_ntiles(
    df: DataFrame,
    scores: Mapping[str, ColumnOrName],
    tile_count: int,
    tie_break: str,
    table_rows: int | None = None,
) -> DataFrame:
    """Add one NTILE column per numeric score, over the whole table; `tie_break` must be unique.

    Finds only the first row of each tile, for all scores at once, then assigns tiles by comparing
    each row with those boundaries, so the table is never shuffled. Pass the row count as
    `table_rows` to avoid an extra count.
    """

    def get_tile_starts(row_count: Column) -> dict[str, Column]:
        base_size = integer_divide(row_count, tile_count)
        remainder = row_count % tile_count
        return {
            str(tile): tile * base_size + F.least(F.lit(tile), remainder) + 1
            for tile in range(tile_count)
        }

    unpivoted_df = df.select(
        tie_break, *(as_column(score).alias(name) for name, score in scores.items())
    ).unpivot(tie_break, list(scores), "_score", "_value")
    order = ["_value", tie_break]
    unpivoted_count = table_rows and table_rows * len(scores)
    boundaries = order_statistics(
        unpivoted_df, order, get_tile_starts, ["_score"], unpivoted_count
    ).collect()
    value_type = unpivoted_df.schema["_value"].dataType
    tie_type = unpivoted_df.schema[tie_break].dataType

    def build_key(value: Column, tie_value: Column) -> Column:
        return sort_key(value.cast(value_type), tie_value.cast(tie_type))

    def assign_tile(name: str) -> Column:
        row_key = build_key(as_column(scores[name]), F.col(tie_break))
        boundary_flags = [
            (
                row_key
                >= build_key(F.lit(boundary["_value"]), F.lit(boundary[tie_break]))
            ).cast("int")
            for boundary in boundaries
            if boundary["_score"] == name
        ]
        return sum(boundary_flags, F.lit(0))

    return df.withColumns({name: assign_tile(name) for name in scores})
