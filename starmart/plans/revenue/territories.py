"""Revenue by sales territory and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_date
from starmart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum,
    round_decimal,
    rounded_mean,
)
from starmart.operators.asof import asof_join
from starmart.operators.joins import lookup
from starmart.operators.ranking import order_by_measure_desc, first_per_key
from starmart.operators.windows import with_running_aggregates
from starmart.plans.products.catalog import aggregate_product_sales, with_category
from starmart.plans.revenue.summaries import aggregate_orders
from starmart.plans.warehouse.facts import join_order_headers
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import Source, read_table


def territory_running_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its territory's running sales total; null dates sort last."""
    orders = _join_territory(read_table(spark, source, "raw_order_header"), source)
    return with_running_aggregates(
        orders.select("sales_order_id", "territory_name", "order_date", "total_due"),
        ["order_date"],
        by=["territory_name"],
        sums={"running_total": "total_due"},
    ).withColumns(
        {
            "order_date": to_date("order_date"),
            "running_total": F.col("running_total").cast(MONEY_TOTAL_TYPE),
        }
    )


def territory_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each territory's revenue and running total by order date; null dates sort last."""
    daily_revenue = (
        read_table(spark, source, "raw_order_header")
        .groupBy("territory_id", to_date("order_date").alias("order_date"))
        .agg(money_sum("total_due").alias("daily_revenue"))
    )
    date_window = Window.partitionBy("territory_id").orderBy(
        F.asc_nulls_last("order_date")
    )
    return _join_territory(daily_revenue, source).select(
        "territory_id",
        "territory_name",
        "order_date",
        "daily_revenue",
        F.sum("daily_revenue").over(date_window).alias("running_total"),
    )


def territory_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the region, order count and revenue of each territory that has orders."""
    return (
        _join_territory(read_table(spark, source, "raw_order_header"), source)
        .groupBy("territory_name", F.col("region_group").alias("region"))
        .agg(
            F.count("*").alias("order_count"),
            round_decimal(F.sum("total_due")).alias("revenue"),
        )
    )


def territory_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each territory's order count, revenue, average order value and top category.

    Orders and lines are aggregated separately so that join fan-out cannot inflate order totals.
    """
    header = read_table(spark, source, "raw_order_header")
    order_metrics = (
        _join_territory(header, source)
        .groupBy("territory_name")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_due").alias("total_revenue"),
            rounded_mean("total_due").alias("avg_order_value"),
        )
    )
    lines = join_order_headers(
        read_table(spark, source, "raw_order_detail"), header, "territory_id"
    )
    category_revenue = (
        with_category(
            _join_territory(aggregate_product_sales(lines, "territory_id"), source),
            source,
        )
        .groupBy("territory_name", F.col("category_name").alias("top_category"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    top_categories = first_per_key(
        category_revenue,
        ["territory_name"],
        order_by_measure_desc("revenue", "top_category"),
    )
    return order_metrics.join(top_categories.drop("revenue"), "territory_name")


def region_year_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue by region and year."""
    return (
        _join_territory(read_table(spark, source, "raw_order_header"), source)
        .groupBy(
            F.col("region_group").alias("region"), F.year("order_date").alias("year")
        )
        .agg(
            F.count("*").alias("order_count"),
            round_decimal(F.sum("total_due")).alias("revenue"),
        )
    )


def revenue_by_historic_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly revenue by the customer's territory as of the order date.

    `moved_orders` counts orders for which the customer's current territory is different.
    """
    orders = read_table(spark, source, "raw_order_header")
    extracts = read_table(spark, source, "customer_extracts")
    matched = asof_join(
        orders.select("customer_id", "order_date", "total_due"),
        extracts.select("customer_id", "extracted_at", "territory_id"),
        "order_date",
        "extracted_at",
        by=["customer_id"],
    )
    year = F.year("order_date").alias("year")
    customer_totals = aggregate_orders(matched, "customer_id", year, "territory_id")

    # The struct distinguishes a customer with a null territory from an unmatched customer.
    current_territories = read_table(spark, source, "raw_customer").select(
        "customer_id", F.struct("territory_id").alias("today")
    )
    territory_changed = F.col("today") != F.struct("territory_id")
    return (
        customer_totals.join(current_territories, "customer_id", "left")
        .groupBy("year", "territory_id")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            F.sum(F.when(territory_changed, F.col("orders")).otherwise(0)).alias(
                "moved_orders"
            ),
        )
    )


def _join_territory(df: DataFrame, source: Source) -> DataFrame:
    territories = build_staging_tables(df.sparkSession, source)["territory"]
    territory_lookup = territories.select(
        "territory_id", "territory_name", "region_group"
    )
    return lookup(df, territory_lookup, "territory_id", "inner")
