"""Sequence orders by date and rank them by value across the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.numbers import MONEY_TOTAL_TYPE, rounded_ratio
from starmart.operators.windows import (
    global_aggregates,
    with_running_aggregates,
    with_sliding_window,
)
from starmart.sources.tables import Source, read_table


def order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number orders chronologically and add a running total, moving average and lag/lead amounts."""
    orders = read_table(spark, source, "raw_order_header")
    numbered = with_running_aggregates(
        orders.select("sales_order_id", "order_date", "total_due"),
        ["order_date", "sales_order_id"],
        rank="row_num",
        sums={"running_total": "total_due"},
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-2, 0)
        return {
            "recent_total": F.sum("total_due").over(trailing_window),
            "recent_count": F.count("total_due").over(trailing_window),
            "previous_amount": F.lag("total_due").over(window),
            "next_amount": F.lead("total_due").over(window),
        }

    return with_sliding_window(
        numbered, "row_num", build_window_columns, preceding=2, following=1
    ).select(
        "sales_order_id",
        "row_num",
        "total_due",
        F.col("running_total").cast(MONEY_TOTAL_TYPE),
        rounded_ratio("recent_total", "recent_count").alias("moving_avg_3"),
        "previous_amount",
        "next_amount",
        (F.col("total_due") - F.col("previous_amount")).alias(
            "difference_from_previous"
        ),
    )


def order_value_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank every order by value across the whole table and compare it with the mean."""
    orders = read_table(spark, source, "raw_order_header").select(
        "sales_order_id", "total_due"
    )
    ranked = with_running_aggregates(
        orders, [-F.col("total_due")], rank="value_rank", dense_rank="value_dense_rank"
    )
    global_stats = global_aggregates(
        orders, total=F.sum("total_due"), count=F.count("total_due")
    )
    # The mean may be a non-terminating decimal, so keep the difference as an exact fraction.
    diff_numerator = F.col("total_due") * global_stats["count"] - global_stats["total"]
    return ranked.withColumns(
        {
            "diff_from_avg": rounded_ratio(diff_numerator, global_stats["count"]),
            "above_average": diff_numerator > 0,
        }
    )
