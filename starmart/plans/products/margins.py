"""Gross margin per product, based on standard cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import money_sum, ratio
from starmart.operators.joins import lookup
from starmart.plans.warehouse.facts import join_order_headers
from starmart.plans.warehouse.marts import DIMENSIONS
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import Source


def product_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each sold product's gross margin and number of order lines sold at a loss.

    Amounts include only lines with a non-null total and cost, so that the two are comparable.
    """
    staging = build_staging_tables(spark, source)
    lines = join_order_headers(staging["order_detail"], staging["order_header"])
    costs = staging["product"].select("product_id", "standard_cost")
    line_total = F.col("line_total")
    line_cost = F.col("order_qty") * F.col("standard_cost")
    is_costed = line_total.isNotNull() & line_cost.isNotNull()
    margin = F.col("net_amount") - F.col("cost_amount")
    return (
        lookup(lines, costs, "product_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_costed).alias("costed_lines"),
            F.sum(F.when(is_costed, line_total)).alias("net_amount"),
            money_sum(F.when(is_costed, line_cost)).alias("cost_amount"),
            F.count_if(line_total < line_cost).alias("loss_lines"),
        )
        .join(DIMENSIONS["dim_product"].rows(spark, staging), "product_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            "line_count",
            "costed_lines",
            "net_amount",
            "cost_amount",
            margin.alias("margin"),
            ratio(margin, "net_amount").alias("margin_rate"),
            "loss_lines",
        )
    )
