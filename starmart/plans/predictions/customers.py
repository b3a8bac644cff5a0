"""Customer churn and lifetime value predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.numbers import zero_if_null, ratio, round_decimal
from starmart.operators.joins import lookup
from starmart.plans.predictions import DEFAULT_CUTOFF
from starmart.plans.predictions.behaviour import (
    DAYS_PER_YEAR,
    build_customer_features,
    fit_glm,
    build_training_examples,
    compute_training_horizon,
)
from starmart.runtime.scratch import materialize_with_metrics
from starmart.sources.tables import Source, read_table

# Weight, in orders, of the global mean when smoothing a customer's margin per order.
PRIOR_ORDERS = 2


def customer_churn_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of placing no order in the year from the cutoff.

    `churned` is the observed outcome, limited to the available orders, for evaluating the
    predictions. Probabilities fitted on a horizon shorter than a year are compounded to a year.
    """
    orders = read_table(spark, source, "raw_order_header")
    horizon = compute_training_horizon(orders, cutoff)
    churned = F.col("later_orders") == 0
    # Lifetime order counts add no accuracy here and are misleading after a one-off order spike.
    features = [F.col("recency_days") / DAYS_PER_YEAR, F.log1p("recent_orders")]
    examples = build_training_examples(orders, cutoff, horizon)
    prior = F.exp(-_baseline_order_count(horizon))
    churn_probability = fit_glm(examples, features, churned, "binomial", prior) ** (
        DAYS_PER_YEAR / horizon
    )
    return build_customer_features(orders, cutoff, horizon).select(
        "customer_id",
        "frequency",
        "recency_days",
        churned.alias("churned"),
        churn_probability.alias("churn_probability"),
    )


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    years: int = 3,
    discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate each customer's lifetime value as pre-cutoff margin plus discounted future margin.

    Next year's margin is the expected number of orders times the expected margin per order.
    Later years are scaled by a retention rate: the ratio of established customers' order counts
    in consecutive horizons. Customers with no order history cannot be scored and get 0.
    """
    orders = read_table(spark, source, "raw_order_header")
    horizon = compute_training_horizon(orders, cutoff)
    is_established = F.col("tenure_days") >= horizon
    examples, training_metrics = materialize_with_metrics(
        build_training_examples(orders, cutoff, horizon),
        retention=ratio(
            F.sum(F.when(is_established, F.col("later_orders"))),
            F.sum(F.when(is_established, F.col("recent_orders"))),
        ),
    )
    # Log-transform the counts so that a very high-volume customer does not dominate the fit.
    count_cols = ("recency_days", "tenure_days", "frequency", "recent_orders")
    features = [F.col("recency_days") / DAYS_PER_YEAR, *map(F.log1p, count_cols)]
    label = F.col("later_orders")
    prior = _baseline_order_count(horizon)
    order_rate = (
        fit_glm(examples, features, label, "poisson", prior) * DAYS_PER_YEAR / horizon
    )
    retention = (
        1.0 if training_metrics["retention"] is None else training_metrics["retention"]
    )
    discount_factor = 1 / (1 + discount_rate)
    present_value_factor = sum(
        retention**year * discount_factor ** (year + 1) for year in range(years)
    )

    past_orders = orders.where(F.col("order_date") < timestamp_ntz_literal(cutoff))
    margins, margin_metrics = materialize_with_metrics(
        _compute_customer_margins(past_orders, source),
        per_order=ratio(F.sum("margin"), F.sum("orders")),
    )
    prior_margin = PRIOR_ORDERS * (margin_metrics["per_order"] or 0.0)
    margin_per_order = (F.col("margin") + prior_margin) / (
        F.col("orders") + PRIOR_ORDERS
    )
    expected_orders = F.when(F.col("frequency") > 0, order_rate).otherwise(0.0)
    next_year_margin = zero_if_null(expected_orders * margin_per_order)
    return (
        read_table(spark, source, "raw_customer")
        .join(build_customer_features(orders, cutoff, horizon), "customer_id", "left")
        .join(margins, "customer_id", "left")
        .select(
            "customer_id",
            zero_if_null("orders").alias("past_orders"),
            round_decimal(zero_if_null("margin")).alias("past_margin"),
            expected_orders.alias("expected_orders_next_year"),
            next_year_margin.alias("expected_margin_next_year"),
            (zero_if_null("margin") + next_year_margin * present_value_factor).alias(
                "lifetime_value"
            ),
        )
    )


def _baseline_order_count(horizon: int) -> Column:
    """Return the fallback order count per horizon: one order every 365 + `recency_days` days."""
    return horizon / (DAYS_PER_YEAR + F.col("recency_days"))


def _compute_customer_margins(orders: DataFrame, source: Source) -> DataFrame:
    """Compute each customer's order count and margin (line totals minus known product costs)."""
    spark = orders.sparkSession
    costs = read_table(spark, source, "raw_product").select(
        "product_id", "standard_cost"
    )
    line_margin = F.col("line_total") - zero_if_null(
        F.col("standard_cost") * F.col("order_qty")
    )
    order_margins = (
        lookup(read_table(spark, source, "raw_order_detail"), costs, "product_id")
        .groupBy("sales_order_id")
        .agg(F.sum(line_margin).alias("margin"))
    )
    return (
        orders.where(F.col("customer_id").isNotNull())
        .join(order_margins, "sales_order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"), zero_if_null(F.sum("margin")).alias("margin")
        )
    )
