"""Exact and approximate distribution statistics for order values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month, month_start, weekday_number
from starmart.functions.numbers import round_decimal, rounded_mean
from starmart.operators.distributions import QUARTILES, box_stats, fit_line, histogram
from starmart.operators.joins import broadcast_if_small, join_null_safe
from starmart.operators.quantiles import exact_quantiles
from starmart.runtime.scratch import materialize_with_metrics
from starmart.sources.schemas import MONEY_TYPE
from starmart.sources.tables import Source, read_table

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# 2**14 registers give a HyperLogLog sketch a standard error below 1%.
_SKETCH_BITS = 14
# Below this limit, a double has enough precision to distinguish amounts with four decimal places.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def basket_value_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median, minimum and maximum order value."""
    orders = read_table(spark, source, "raw_order_header")
    median = exact_quantiles(orders, "total_due", {"median": 0.5}).scalar()
    return orders.agg(
        F.count("total_due").alias("order_count"),
        rounded_mean("total_due").alias("avg_basket"),
        round_decimal(median).alias("median_basket"),
        round_decimal(F.min("total_due")).alias("min_basket"),
        round_decimal(F.max("total_due")).alias("max_basket"),
    )


def order_value_histogram(
    spark: SparkSession, source: Source, bins: int = 50, bin_width: int = 100
) -> DataFrame:
    """Count orders by value in equal-width bins, starting at 0."""
    orders = read_table(spark, source, "raw_order_header")
    return histogram(orders, "total_due", bins, bin_width).withColumnRenamed(
        "count", "order_count"
    )


def weekday_box_stats(
    spark: SparkSession, source: Source, upper_bound: int = 5000
) -> DataFrame:
    """Compute box plot statistics per weekday for order values below `upper_bound`."""
    orders = (
        read_table(spark, source, "raw_order_header")
        .where(F.col("order_date").isNotNull() & (F.col("total_due") < upper_bound))
        .withColumn("weekday", weekday_number("order_date"))
    )
    labels = F.lit(
        [f"{number}-{name}" for number, name in enumerate(WEEKDAYS, start=1)]
    )
    stats = box_stats(orders, "weekday", "total_due").withColumnRenamed(
        "count", "order_count"
    )
    return stats.withColumn("weekday", labels[F.col("weekday")])


def freight_trend_fit(
    spark: SparkSession, source: Source, upper_bound: int = 10_000
) -> DataFrame:
    """Fit a least-squares regression of freight on subtotal, for subtotals below `upper_bound`."""
    orders = read_table(spark, source, "raw_order_header").where(
        F.col("sub_total") < upper_bound
    )
    return fit_line(orders, "sub_total", "freight").withColumnRenamed(
        "count", "order_count"
    )


def approx_order_quartiles(
    spark: SparkSession, source: Source, accuracy: int = 5000
) -> DataFrame:
    """Estimate order value quartiles per territory in a single pass.

    The relative rank error is at most 1/accuracy. The sketch stores doubles, so if an estimate
    exceeds 15 digits of precision, a second pass recovers the exact decimal amount.
    """
    orders = read_table(spark, source, "raw_order_header").select(
        "territory_id", "total_due"
    )
    orders = orders.dropna(subset="total_due")
    sketch = F.percentile_approx(
        F.col("total_due").cast("double"), [*QUARTILES.values()], accuracy
    )
    aggregations = F.count("*").alias("order_count"), sketch.alias("found")
    estimates, metrics = materialize_with_metrics(
        orders.groupBy("territory_id").agg(*aggregations),
        inexact=F.bool_or(
            F.exists("found", lambda value: F.abs(value) >= _MAX_EXACT_DOUBLE_AMOUNT)
        ),
    )
    if metrics["inexact"]:
        return _resolve_exact_amounts(estimates, orders)
    quartiles = [
        F.col("found")[i].cast(MONEY_TYPE).alias(name)
        for i, name in enumerate(QUARTILES)
    ]
    return estimates.select("territory_id", "order_count", *quartiles)


def _resolve_exact_amounts(estimates: DataFrame, orders: DataFrame) -> DataFrame:
    """Select the amount closest to each quartile's rank among those that round to its estimate."""
    as_double = F.col("total_due").cast("double")
    amount = F.when(as_double == F.col("estimate"), F.col("total_due")).alias("amount")
    amount_window = Window.partitionBy("territory_id", "quartile").orderBy("amount")
    ranked = (
        join_null_safe(orders, broadcast_if_small(estimates), ["territory_id"], "inner")
        .select("*", F.posexplode("found").alias("quartile", "estimate"))
        .where(as_double <= F.col("estimate"))
        .groupBy("territory_id", "order_count", "quartile", amount)
        .count()
        .withColumn("last_rank", F.sum("count").over(amount_window))
    )
    quartiles = []
    for i, (name, quantile) in enumerate(QUARTILES.items()):
        candidate = F.when(F.col("quartile") == i, F.col("amount"))
        at_or_above_rank = F.when(
            F.col("last_rank") >= quantile * F.col("order_count"), candidate
        )
        quartiles.append(
            F.coalesce(F.min(at_or_above_rank), F.max(candidate)).alias(name)
        )
    return ranked.groupBy("territory_id", "order_count").agg(*quartiles)


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct customers with orders per month, per year and overall.

    Orders are scanned once to build monthly HyperLogLog sketches, which are merged for rollups.
    """
    monthly_sketches = (
        read_table(spark, source, "raw_order_header")
        .where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumns(
            {
                "year": F.date_format("month", "yyyy"),
                "month": format_year_month("month"),
            }
        )
    )
    period_totals = monthly_sketches.rollup("year", "month").agg(
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    period = F.coalesce("month", "year", F.lit("all"))
    return period_totals.select(
        period.alias("period"), "order_count", "approx_customers"
    )
