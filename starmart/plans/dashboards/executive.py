"""The executive dashboard: KPIs and four revenue breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month, month_start
from starmart.functions.numbers import zero_if_null, round_decimal, rounded_ratio
from starmart.operators.ranking import order_by_measure_desc
from starmart.operators.reshape import union_with_label
from starmart.plans.products.catalog import aggregate_product_sales, with_category
from starmart.plans.revenue.summaries import aggregate_orders
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source, read_table


def executive_dashboard(
    spark: SparkSession, source: Source, top_territories: int = 6
) -> DataFrame:
    """Return KPIs and revenue by month, year, territory and category, one row per panel and label.

    Revenue is the order total including tax and freight; the category panel uses line totals.
    """
    staging = build_staging_tables(spark, source)
    orders = read_table(spark, source, "raw_order_header")
    # Four of the panels roll up from this small pre-aggregation of the orders.
    month = month_start("order_date").alias("month")
    summary = materialize(aggregate_orders(orders, month, "territory_id"))

    def sum_revenue_by(df: DataFrame, label: Column) -> DataFrame:
        return df.groupBy(label.alias("label")).agg(F.sum("revenue").alias("value"))

    territory_sales = summary.join(staging["territory"], "territory_id")
    territory_revenue = sum_revenue_by(territory_sales, F.col("territory_name"))
    yearly_revenue = sum_revenue_by(summary, F.date_format("month", "yyyy"))
    product_sales = with_category(
        aggregate_product_sales(staging["order_detail"]), source
    )
    panels = {
        "kpi": _compute_kpis(summary, orders),
        "month": sum_revenue_by(summary, format_year_month("month")),
        "year": yearly_revenue.withColumn("value", round_decimal("value", 0)),
        "territory": territory_revenue.orderBy(
            order_by_measure_desc("value", "label")
        ).limit(top_territories),
        "category": sum_revenue_by(product_sales, F.col("category_name")),
    }
    rounded = {
        name: df.withColumn("value", round_decimal("value"))
        for name, df in panels.items()
    }
    return union_with_label(rounded, "panel")


def _compute_kpis(summary: DataFrame, orders: DataFrame) -> DataFrame:
    kpis = {
        "total_revenue_mio": rounded_ratio(F.sum("revenue"), F.lit(1_000_000)),
        "total_orders": zero_if_null(F.sum("orders")),
        "avg_order_value": rounded_ratio(F.sum("revenue"), F.sum("priced_orders")),
        "unique_customers": orders.agg(F.count_distinct("customer_id")).scalar(),
    }
    wide = summary.agg(
        *(round_decimal(expr).alias(name) for name, expr in kpis.items())
    )
    return wide.unpivot([], list(kpis), "label", "value")
