"""Revenue trends. Windows run on one row per period, so they stay small at any order volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import (
    to_date,
    format_year_month,
    month_start,
    weekday_number,
)
from starmart.functions.numbers import (
    money_sum,
    ratio,
    round_decimal,
    rounded_percent,
    rounded_ratio,
    zero_fill_columns,
)
from starmart.operators.ranking import order_by_measure_desc
from starmart.operators.reshape import pivot
from starmart.plans.revenue.summaries import aggregate_orders
from starmart.plans.warehouse.dimensions import with_date_attributes
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source, read_table


def aggregate_revenue_by_period(orders: DataFrame, period: Column) -> DataFrame:
    """Return order count, revenue and `previous` revenue per `period`, excluding null dates."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(period.alias("period"))
        .agg(F.count("*").alias("order_count"), money_sum("total_due").alias("revenue"))
        .withColumn("previous", F.lag("revenue").over(Window.orderBy("period")))
    )


def monthly_revenue_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly order count, revenue and change from the previous month with orders."""
    orders = read_table(spark, source, "raw_order_header")
    change = F.col("revenue") - F.col("previous")
    return aggregate_revenue_by_period(orders, month_start("order_date")).select(
        format_year_month("period").alias("month"),
        "order_count",
        "revenue",
        F.col("previous").alias("prev_month_revenue"),
        change.alias("change_abs"),
        ratio(change * 100, "previous").alias("change_pct"),
    )


def yearly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly revenue and percent growth over the previous year with orders."""
    orders = read_table(spark, source, "raw_order_header")
    return aggregate_revenue_by_period(orders, F.year("order_date")).select(
        F.col("period").alias("year"),
        round_decimal("revenue").alias("revenue"),
        rounded_percent(F.col("revenue") - F.col("previous"), "previous", 1).alias(
            "yoy_pct"
        ),
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily revenue with its seven-trading-day moving average, running total and rank."""
    daily_revenue = aggregate_revenue_by_period(
        read_table(spark, source, "raw_order_header"), to_date("order_date")
    )
    date_window = Window.orderBy("period")
    rolling_window = date_window.rowsBetween(-6, Window.currentRow)
    rank_window = Window.orderBy(*order_by_measure_desc("revenue", "period"))
    moving_avg = rounded_ratio(
        F.sum("revenue").over(rolling_window), F.count("revenue").over(rolling_window)
    )
    return daily_revenue.select(
        F.col("period").alias("sale_date"),
        F.col("revenue").alias("daily_total"),
        moving_avg.alias("moving_avg_7d"),
        F.sum("revenue").over(date_window).alias("running_total"),
        F.row_number().over(rank_window).cast("bigint").alias("revenue_rank"),
    )


def calendar_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily order count and revenue from the first order to the last, zero-filling gaps."""
    daily_revenue = materialize(
        read_table(spark, source, "raw_order_header")
        .groupBy(to_date("order_date").alias("date_actual"))
        .agg(F.count("*").alias("order_count"), money_sum("total_due").alias("revenue"))
    )
    date_range = daily_revenue.agg(
        F.sequence(F.min("date_actual"), F.max("date_actual")).alias("days")
    )
    calendar = with_date_attributes(
        date_range.select(F.explode("days").alias("date_actual"))
    )
    return calendar.join(daily_revenue, "date_actual", "left").select(
        *calendar.columns, *zero_fill_columns("order_count", "revenue")
    )


def order_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and average order value by month of year and by weekday (Sunday is 0)."""
    month_weekday_totals = aggregate_orders(
        read_table(spark, source, "raw_order_header"),
        F.month("order_date").alias("month"),
        weekday_number("order_date").alias("weekday"),
    )
    return (
        month_weekday_totals.unpivot(
            ["orders", "priced_orders", "revenue"], None, "period_type", "period"
        )
        .groupBy("period_type", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            rounded_ratio(F.sum("revenue"), F.sum("priced_orders")).alias(
                "avg_revenue"
            ),
        )
    )


def revenue_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot revenue to one row per year and one column per month, rounded to whole units."""
    orders = read_table(spark, source, "raw_order_header").where(
        F.col("order_date").isNotNull()
    )
    months = {f"m{month:02d}": month for month in range(1, 13)}
    year = F.year("order_date").alias("year")
    return pivot(
        orders,
        [year],
        F.month("order_date"),
        months,
        round_decimal(F.sum("total_due"), 0),
    )
