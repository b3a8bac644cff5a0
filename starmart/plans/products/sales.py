"""Product sales reports: top sellers, price distributions and product affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import bucketize, mean, round_decimal
from starmart.operators.affinity import top_pairs
from starmart.operators.ranking import order_by_measure_desc, paginate
from starmart.plans.products.catalog import aggregate_product_sales, with_product_name
from starmart.sources.tables import Source, read_table

# Minimum unit price of each band; cheaper lines are "Budget".
UNIT_PRICE_BANDS = {"Mid-range": 50, "Premium": 200, "Luxury": 1000}


def top_products_by_units(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top products by units sold. Products with the same name are grouped together."""
    sales = with_product_name(
        aggregate_product_sales(read_table(spark, source, "raw_order_detail")), source
    )
    totals = sales.groupBy("product_name").agg(
        F.sum("units").alias("total_quantity"), F.sum("revenue").alias("total_revenue")
    )
    return paginate(
        totals, order_by_measure_desc("total_quantity", "product_name"), top
    )


def product_affinity(
    spark: SparkSession, source: Source, top: int = 15, count_threshold: int = 50
) -> DataFrame:
    """Return the product name pairs whose lines co-occur most often in the same order."""
    lines = with_product_name(read_table(spark, source, "raw_order_detail"), source)
    pairs = top_pairs(lines, "sales_order_id", "product_name", top, count_threshold)
    return pairs.toDF("product_1", "product_2", "bought_together")


def price_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line count, units and revenue by unit price band. Null prices count as Luxury."""
    segment = F.nvl2(
        "unit_price",
        bucketize("unit_price", UNIT_PRICE_BANDS, "Budget"),
        F.lit("Luxury"),
    )
    return (
        read_table(spark, source, "raw_order_detail")
        .groupBy(segment.alias("price_segment"))
        .agg(
            F.count("*").alias("transactions"),
            F.sum("order_qty").alias("units"),
            round_decimal(F.sum("line_total")).alias("revenue"),
        )
    )


def product_price_stats(
    spark: SparkSession, source: Source, revenue_threshold: int = 1000
) -> DataFrame:
    """Compute unit price statistics for each product with revenue above `revenue_threshold`."""
    price_range = F.max("unit_price") - F.min("unit_price")
    # Merging floating-point partial aggregates can give identical prices a tiny nonzero stddev.
    price_stddev = F.stddev_samp("unit_price") * F.signum(price_range)
    return (
        read_table(spark, source, "raw_order_detail")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("unit_price").alias("priced_lines"),
            F.sum("line_total").alias("revenue"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            price_range.alias("price_range"),
            mean("unit_price").alias("avg_price"),
            price_stddev.alias("stddev_price"),
        )
        .where(F.col("revenue") > revenue_threshold)
    )
