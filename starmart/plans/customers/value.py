"""Identify high-value customers and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import (
    money_sum,
    zero_if_null,
    round_decimal,
    rounded_percent,
)
from starmart.operators.joins import lookup
from starmart.operators.quantiles import order_statistics
from starmart.operators.ranking import order_by_measure_desc, top_per_group
from starmart.operators.windows import global_aggregates
from starmart.runtime.scratch import materialize_with_metrics
from starmart.sources.tables import Source, read_table


def pareto_split(
    spark: SparkSession, source: Source, top_percent: int = 20
) -> DataFrame:
    """Compute the revenue share of the top-spending customers versus the rest.

    Only the spend cutoff for the top segment is needed, which avoids ranking all customers.
    `cumulative_pct` also includes all customers tied with a segment's lowest spender.
    """
    spend = F.col("spend")
    customers, metrics = materialize_with_metrics(
        _read_customer_orders(spark, source)
        .groupBy("customer_id")
        .agg(zero_if_null(F.sum("total_due")).alias("spend")),
        count=F.count("*"),
    )
    top_count = metrics["count"] * top_percent // 100
    bottom_count = metrics["count"] - top_count
    cutoff_row = order_statistics(
        customers, ["spend"], lambda _: {"cut": F.lit(bottom_count + 1)}
    ).first()
    cutoff = F.lit(cutoff_row and cutoff_row.spend).cast(
        customers.schema["spend"].dataType
    )

    total = F.sum(spend)
    top_spend_with_ties = zero_if_null(F.sum(F.when(spend >= cutoff, spend)))
    top_spend = top_spend_with_ties - zero_if_null(
        (F.count_if(spend >= cutoff) - top_count) * cutoff
    )

    def build_segment(
        name: str, customer_count: int, revenue: Column, cumulative: Column
    ) -> Column:
        sums = F.struct(
            revenue.alias("own"), cumulative.alias("cumulative"), total.alias("total")
        )
        return F.struct(
            F.lit(name).alias("segment"),
            F.lit(customer_count).cast("bigint").alias("customers"),
            F.when(F.lit(customer_count > 0), sums).alias("spend"),
        )

    top = build_segment(
        f"Top {top_percent}%", top_count, top_spend, top_spend_with_ties
    )
    bottom = build_segment(
        f"Bottom {100 - top_percent}%", bottom_count, total - top_spend, total
    )
    return customers.select(F.inline(F.array(top, bottom))).select(
        "segment",
        "customers",
        round_decimal("spend.own").alias("revenue"),
        rounded_percent("spend.own", "spend.total", 1).alias("pct"),
        rounded_percent("spend.cumulative", "spend.total", 1).alias("cumulative_pct"),
    )


def high_value_customers(
    spark: SparkSession, source: Source, total_above: int = 2000
) -> DataFrame:
    """Return customers who spent more than `total_above`, with their largest order and any ties."""
    orders = _read_customer_orders(spark, source)
    accounts = read_table(spark, source, "raw_customer").select(
        "customer_id", "account_number"
    )
    high_spenders = (
        orders.groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_due").alias("total_amount"),
            F.max("total_due").alias("highest_order"),
        )
        .where(F.col("total_amount") > total_above)
        .join(accounts, "customer_id")
    )
    # Including the amount in the join key spreads a skewed customer's orders across many tasks.
    order_amounts = orders.withColumnRenamed("total_due", "highest_order")
    return order_amounts.join(high_spenders, ["customer_id", "highest_order"]).select(
        "sales_order_id",
        "customer_id",
        "account_number",
        "order_count",
        "total_amount",
        "highest_order",
    )


def premium_product_buyers(
    spark: SparkSession, source: Source, times_mean: int = 2
) -> DataFrame:
    """Return customers who bought a product listed above a multiple of the mean list price."""
    products = read_table(spark, source, "raw_product")
    stats = global_aggregates(
        products, total=F.sum("list_price"), count=F.count("list_price")
    )
    premium_products = products.where(
        F.col("list_price") * stats["count"] > times_mean * stats["total"]
    )
    premium_orders = (
        lookup(
            read_table(spark, source, "raw_order_detail"),
            premium_products,
            "product_id",
            "semi",
        )
        .select("sales_order_id", F.lit(True).alias("is_premium"))
        .distinct()
    )
    buyers = (
        _read_customer_orders(spark, source)
        .join(premium_orders, "sales_order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count("is_premium").alias("premium_orders"),
        )
        .where(F.col("premium_orders") > 0)
    )
    accounts = read_table(spark, source, "raw_customer").select(
        "customer_id", "account_number"
    )
    return accounts.join(buyers, "customer_id")


def customer_top_orders(
    spark: SparkSession, source: Source, per_customer: int = 3
) -> DataFrame:
    """Return each customer's largest orders by total due."""
    return top_per_group(
        _read_customer_orders(spark, source),
        ["customer_id"],
        order_by_measure_desc("total_due", "sales_order_id"),
        per_customer,
        "rank_in_customer",
    )


def _read_customer_orders(spark: SparkSession, source: Source) -> DataFrame:
    orders = read_table(spark, source, "raw_order_header").where(
        F.col("customer_id").isNotNull()
    )
    return orders.select("sales_order_id", "customer_id", "order_date", "total_due")
