"""Reconcile amounts and rows across tables and layers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import reconcile
from starmart.operators.profiling import table_difference
from starmart.operators.reshape import union_with_label
from starmart.plans.dashboards.stars import get_sales_star
from starmart.plans.products.catalog import aggregate_product_sales
from starmart.plans.quality.suites import SUBTOTAL_TOLERANCE
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse


def order_totals(
    header: DataFrame, lines: DataFrame, amount_col: str = "line_total"
) -> DataFrame:
    """Compare each staged order's subtotal with the sum of its line amounts."""
    return reconcile(header, lines, "sales_order_id", "subtotal_amount", amount_col)


def reconcile_order_totals(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    tolerance: Decimal = Decimal(SUBTOTAL_TOLERANCE),
) -> DataFrame:
    """List orders whose subtotal differs from the sum of their lines in staging or the fact table.

    Uses the stored fact table if a warehouse is given; otherwise derives it from the source.
    """
    staging = build_staging_tables(spark, source)
    header = staging["order_header"]
    detail = staging["order_detail"]
    fact = get_sales_star(spark, source, warehouse).fact
    totals_by_layer = {
        "staging": order_totals(header, detail),
        "fact": order_totals(header, fact, "net_amount"),
    }
    return union_with_label(totals_by_layer, "layer").where(F.col("diff") > tolerance)


def reconcile_product_revenue(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the product names whose revenue differs between the star schema and staging."""
    staging = build_staging_tables(spark, source)
    sales = aggregate_product_sales(staging["order_detail"])
    staging_totals = sales.join(staging["product"], "product_id", "left")
    star_totals = get_sales_star(spark, source, warehouse).totals(
        {"product": ["product_name"]}
    )
    return (
        staging_totals.unionByName(star_totals, allowMissingColumns=True)
        .groupBy("product_name")
        .agg(
            F.sum("revenue").alias("staging_amount"),
            F.sum("net_amount").alias("star_amount"),
        )
        .where(~F.col("staging_amount").eqNullSafe(F.col("star_amount")))
    )


def orphan_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing order headers whose orphan lines are dropped from the fact table."""
    detail = read_table(spark, source, "raw_order_detail")
    orphans = materialize(
        detail.groupBy("sales_order_id")
        .agg(
            F.count("*").alias("orphan_lines"), F.sum("line_total").alias("lost_amount")
        )
        .join(read_table(spark, source, "raw_order_header"), "sales_order_id", "anti")
    )
    orphan_line_count = orphans.agg(F.sum("orphan_lines")).scalar()
    report_df = orphans.withColumn("detail_rows", detail.groupBy().count().scalar())
    return report_df.withColumn("fact_rows", F.col("detail_rows") - orphan_line_count)


def customer_table_difference(spark: SparkSession, source: Source) -> DataFrame:
    """List the rows that differ between the current customer table and its latest extract."""
    columns = ["customer_id", "person_id", "store_id", "territory_id", "account_number"]
    extracts = read_table(spark, source, "customer_extracts")
    latest = extracts.where(
        F.col("extracted_at") == extracts.agg(F.max("extracted_at")).scalar()
    )
    current = read_table(spark, source, "raw_customer")
    return table_difference(
        current.select(columns), latest.select(columns), ("current", "extract")
    )
