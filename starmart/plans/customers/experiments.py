"""A/B test analysis of email promotions against a control group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import mean, zero_if_null
from starmart.operators.joins import lookup
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source


def promotion_ab_test(
    spark: SparkSession, source: Source, control: int = 0, z_score: float = 1.96
) -> DataFrame:
    """Compare each promotion arm's conversion rate and revenue per customer with the control's.

    Customers without orders count as 0. The confidence interval is the difference in means plus
    or minus `z_score` standard errors, using unpooled variances.
    """
    staging = build_staging_tables(spark, source)
    assignments = (
        staging["person"]
        .select("person_id", F.col("email_promotion").alias("arm"))
        .dropna()
    )
    customer_metrics = (
        staging["order_header"]
        .groupBy("customer_id")
        .agg(F.lit(1).alias("conversion"), F.sum("total_amount").alias("revenue"))
    )
    metric_value = zero_if_null("value")
    arm_stats = materialize(
        lookup(staging["customer"], assignments, "person_id", "inner")
        .join(customer_metrics, "customer_id", "left")
        .unpivot("arm", ["conversion", "revenue"], "metric", "value")
        .groupBy("arm", "metric")
        .agg(
            F.count("*").alias("subjects"),
            mean(metric_value).alias("mean_value"),
            (F.var_samp(metric_value) / F.count("*")).alias("variance"),
        )
    )
    control_stats = arm_stats.where(F.col("arm") == control).select(
        "metric", F.struct("mean_value", "variance").alias("control")
    )
    baseline = F.when(F.col("arm") != control, F.col("control"))
    difference = F.col("mean_value") - baseline.mean_value
    std_error = F.sqrt(F.col("variance") + baseline.variance)
    return arm_stats.join(F.broadcast(control_stats), "metric", "left").select(
        "arm",
        "metric",
        "subjects",
        "mean_value",
        difference.alias("difference"),
        std_error.alias("std_error"),
        (difference - z_score * std_error).alias("ci_low"),
        (difference + z_score * std_error).alias("ci_high"),
    )
