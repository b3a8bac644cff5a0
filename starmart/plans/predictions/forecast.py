"""A seasonal forecast of monthly revenue."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_date, month_start, calendar_month_diff
from starmart.functions.numbers import money_sum, zero_if_null, ratio
from starmart.plans.predictions import DEFAULT_CUTOFF
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source, read_table


def revenue_forecast(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast twelve months of revenue from the cutoff, with actuals and a prior-year baseline.

    The model multiplies an annual growth factor by a seasonal level for each calendar month.
    Growth is the median year-over-year ratio of monthly revenue. A month's level is the median
    of its historical revenues, each growth-adjusted to the forecast year. Medians make both robust
    to outlier orders. All months before the cutoff are used, weighted by the square root of their
    number of days with orders, so that sparse months count for less than full ones.
    """
    if cutoff.day != 1:
        raise ValueError(f"The cut-off must be the first day of a month, not {cutoff}")
    month_offset = calendar_month_diff(F.lit(cutoff), month_start("order_date"))
    monthly_revenue = materialize(
        read_table(spark, source, "raw_order_header")
        .where(month_offset < 12)
        .withColumns(
            {
                "season": F.pmod(month_offset, F.lit(12)),
                "years_ago": -F.floor(month_offset / 12),
            }
        )
        .groupBy("season", "years_ago")
        .agg(
            zero_if_null(money_sum("total_due")).alias("revenue"),
            F.floor(F.sqrt(F.count_distinct(to_date("order_date")))).alias("weight"),
        )
    )
    revenue = F.col("revenue")
    years_ago = F.col("years_ago")
    growth = _median_yoy_growth(monthly_revenue.where(years_ago > 0))
    adjusted_revenue = revenue * F.pow(growth, years_ago)
    valid_revenue = F.when(
        (years_ago > 0) & (F.abs(adjusted_revenue) < math.inf), adjusted_revenue
    )
    seasonal_level = F.percentile(valid_revenue, 0.5, F.col("weight"))
    seasons = spark.range(12).select(F.col("id").cast("int").alias("season"))
    return (
        seasons.join(monthly_revenue, "season", "left")
        .groupBy(F.add_months(F.lit(cutoff), "season").alias("month"))
        .agg(
            zero_if_null(F.max(F.when(years_ago == 0, revenue))).alias(
                "actual_revenue"
            ),
            zero_if_null(F.max(F.when(years_ago == 1, revenue))).alias(
                "baseline_revenue"
            ),
            F.greatest(seasonal_level, F.lit(0.0)).alias("forecast_revenue"),
        )
    )


def _median_yoy_growth(history: DataFrame) -> float:
    """Return the weighted median year-over-year growth factor, or 1 with no comparable months."""
    prior_year_window = (
        Window.partitionBy("season").orderBy("years_ago").rangeBetween(1, 1)
    )
    ratios = history.where(F.col("revenue") > 0).select(
        ratio("revenue", F.max("revenue").over(prior_year_window)).alias("growth"),
        F.least("weight", F.max("weight").over(prior_year_window)).alias("weight"),
    )
    return ratios.agg(F.percentile("growth", 0.5, F.col("weight"))).first()[0] or 1.0
