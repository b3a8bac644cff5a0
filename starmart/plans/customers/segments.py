"""Segment customers by purchase behaviour or customer type."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import to_date
from starmart.functions.numbers import (
    bucketize,
    money_sum,
    zero_if_null,
    ratio,
    round_decimal,
    rounded_ratio,
    zero_fill_columns,
)
from starmart.operators.joins import broadcast_if_small, lookup
from starmart.operators.quantiles import with_ntiles
from starmart.operators.windows import with_running_aggregates
from starmart.plans.revenue.summaries import aggregate_orders
from starmart.runtime.scratch import materialize, materialize_with_metrics
from starmart.sources.frames import create_dataframe
from starmart.sources.tables import Source, read_table

# Minimum sum of the three quintile scores for each segment; lower totals are "At Risk".
RFM_SEGMENT_THRESHOLDS = {"Champions": 13, "Loyal": 10, "Potential": 7}
# Minimum revenue for each tier; customers below these are "Bronze", or "Inactive" with no revenue.
SPEND_TIER_THRESHOLDS = {"VIP": 3000, "Gold": 2000, "Silver": 1000}
# Maps each person type to its market segment.
MARKET_SEGMENTS = (("IN", "Consumer"), ("SC", "Corporate"), ("GC", "Home Office"))


def rfm_segments(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value, and assign segments.

    Recency is measured relative to `as_of`, which defaults to the latest order date.
    """
    customers, metrics = materialize_with_metrics(
        read_table(spark, source, "raw_order_header")
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            to_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            zero_if_null(F.sum("total_due")).alias("spend"),
        ),
        latest_day=F.max("last_day"),
        known=F.count("customer_id"),
    )
    recency = F.datediff(F.lit(as_of or metrics["latest_day"]), "last_day")
    rfm_df = customers.where(F.col("customer_id").isNotNull()).withColumn(
        "recency_days", recency
    )
    scores = {
        "r_score": -F.col("recency_days"),
        "f_score": "frequency",
        "m_score": "spend",
    }
    total_score = F.col("r_score") + F.col("f_score") + F.col("m_score")
    scored = with_ntiles(
        rfm_df, scores, 5, tie_break="customer_id", table_rows=metrics["known"]
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        round_decimal("spend").alias("monetary"),
        *scores,
        total_score.alias("rfm_total"),
        bucketize(total_score, RFM_SEGMENT_THRESHOLDS, "At Risk").alias("segment"),
    )


def customer_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order count, line revenue, spend tier and revenue rank.

    Includes customers with no orders.
    """
    order_totals = (
        read_table(spark, source, "raw_order_detail")
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("revenue"), F.count("line_total").alias("lines"))
    )
    customer_totals = (
        read_table(spark, source, "raw_order_header")
        .join(order_totals, "sales_order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            rounded_ratio(F.sum("revenue"), F.sum("lines")).alias("avg_line_value"),
        )
    )
    customers = materialize(
        read_table(spark, source, "raw_customer")
        .join(customer_totals, "customer_id", "left")
        .select(
            "customer_id",
            *zero_fill_columns("order_count", "revenue", "avg_line_value"),
        )
    )
    default_tier = F.when(F.col("revenue") > 0, "Bronze").otherwise("Inactive")
    tiered = customers.withColumn(
        "customer_tier", bucketize("revenue", SPEND_TIER_THRESHOLDS, default_tier)
    )
    return with_running_aggregates(tiered, [-F.col("revenue")], rank="revenue_rank")


def segment_sales(
    spark: SparkSession, source: Source, segments: Any = MARKET_SEGMENTS
) -> DataFrame:
    """Aggregate orders and revenue by customer territory and market segment.

    `segments` maps `person_type` to `segment`, as pairs or as a pandas, Polars or Arrow frame.
    """
    segment_lookup = create_dataframe(
        spark, segments, "person_type string, segment string"
    )
    person_types = read_table(spark, source, "raw_person").select(
        F.col("business_entity_id").alias("person_id"), "person_type"
    )
    customers = lookup(
        read_table(spark, source, "raw_customer"), person_types, "person_id"
    )
    customer_totals = aggregate_orders(
        read_table(spark, source, "raw_order_header"), "customer_id"
    )
    return (
        customer_totals.join(customers, "customer_id")
        .join(broadcast_if_small(segment_lookup), "person_type", "left")
        .groupBy("territory_id", "segment")
        .agg(
            F.sum("orders").alias("order_count"),
            money_sum("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), F.sum("priced_orders")).alias("avg_order_value"),
        )
    )
