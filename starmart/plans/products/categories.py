"""Sales by product category and subcategory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.numbers import (
    zero_if_null,
    round_decimal,
    rounded_mean,
    rounded_percent,
)
from starmart.operators.ranking import order_by_measure_desc
from starmart.operators.reshape import pivot
from starmart.plans.products.catalog import (
    categorise_products,
    aggregate_product_sales,
    with_category,
)
from starmart.plans.warehouse.facts import join_order_headers
from starmart.sources.tables import Source, read_table


def category_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's order count, units, revenue and share of categorised revenue."""
    category_totals = (
        with_category(read_table(spark, source, "raw_order_detail"), source)
        .groupBy("category_name")
        .agg(
            F.count_distinct("sales_order_id").alias("order_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    share = rounded_percent("revenue", F.sum("revenue").over(Window.partitionBy()))
    return category_totals.withColumns(
        {"revenue": round_decimal("revenue"), "revenue_share_pct": share}
    )


def subcategory_summary(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top subcategories by revenue. Counts and mean prices include unsold products."""
    products = categorise_products(read_table(spark, source, "raw_product"), source)
    return (
        products.where(F.col("category_name").isNotNull())
        .join(
            aggregate_product_sales(read_table(spark, source, "raw_order_detail")),
            "product_id",
            "left",
        )
        .groupBy("category_name", "subcategory_name")
        .agg(
            F.count("*").alias("product_count"),
            zero_if_null(F.sum("units")).alias("total_quantity"),
            round_decimal(zero_if_null(F.sum("revenue"))).alias("total_revenue"),
            rounded_mean("list_price").alias("avg_list_price"),
        )
        .orderBy(
            order_by_measure_desc("total_revenue", "category_name", "subcategory_name")
        )
        .limit(top)
    )


def category_year_pivot(
    spark: SparkSession, source: Source, first_year: int = 2011, last_year: int = 2014
) -> DataFrame:
    """Pivot revenue to one row per category and one column per year, filling nulls with 0."""
    year_cols = {f"y{year}": year for year in range(first_year, last_year + 1)}
    sales = _aggregate_sales_by_period(spark, source, F.year("order_date"))
    pivoted_df = pivot(sales, ["category_name"], "period", year_cols, F.sum("revenue"))
    return pivoted_df.withColumns({name: zero_if_null(name) for name in year_cols})


def category_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by month and category."""
    return (
        _aggregate_sales_by_period(spark, source, month_start("order_date"))
        .groupBy(F.col("period").alias("month"), "category_name")
        .agg(round_decimal(F.sum("revenue")).alias("revenue"))
    )


def _aggregate_sales_by_period(
    spark: SparkSession, source: Source, period: Column
) -> DataFrame:
    orders = read_table(spark, source, "raw_order_header").withColumn("period", period)
    lines = join_order_headers(
        read_table(spark, source, "raw_order_detail"), orders, "period"
    )
    return with_category(aggregate_product_sales(lines, "period"), source)
