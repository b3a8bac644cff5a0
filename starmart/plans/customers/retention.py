"""Customer cohort retention and order frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, calendar_month_diff
from starmart.functions.numbers import bucketize
from starmart.sources.tables import Source, read_table

# Minimum order count for each band of repeat customers.
ORDER_COUNT_BANDS = {"2-5 orders": 2, "6-10 orders": 6, "10+ orders": 11}


def cohort_retention(
    spark: SparkSession, source: Source, months: int = 12
) -> DataFrame:
    """Count active customers by first-purchase month and months since that first purchase."""
    # Deduplicate by customer and month to keep window partitions small, even for frequent buyers.
    active_months = (
        read_table(spark, source, "raw_order_header")
        .select("customer_id", month_start("order_date").alias("month"))
        .dropna()
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .withColumn("months_since_first", calendar_month_diff("cohort_month", "month"))
        .where(F.col("months_since_first") <= months)
        .groupBy("cohort_month", "months_since_first")
        .agg(F.count("*").alias("customer_count"))
    )


def order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by exact order count and by order count band."""
    segment_window = Window.partitionBy("segment")
    return (
        read_table(spark, source, "raw_order_header")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"))
        .groupBy("order_count")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("segment", bucketize("order_count", ORDER_COUNT_BANDS, "1 order"))
        .withColumn("segment_customers", F.sum("customer_count").over(segment_window))
    )
