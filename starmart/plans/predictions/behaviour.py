"""Build customer behaviour features and fit models that predict future orders.

Models are trained on features as of one horizon before the cutoff, so that the labels (orders
within that horizon) are fully observed. They are then applied to features as of the cutoff.
The horizon is one year, or less if there is not enough history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_date
from starmart.runtime.scratch import materialize_with_metrics

DAYS_PER_YEAR = 365
_REGULARISATION = 0.001
# Partial sums are merged in task completion order, so a coefficient's last digits vary by run.
_COEFFICIENT_DIGITS = 6


def compute_training_horizon(orders: DataFrame, cutoff: date) -> int:
    """Return the horizon in days: half the 75th percentile of customer tenure, capped at a year.

    Using a percentile prevents a few early outlier orders from inflating a short history.
    """
    tenure_counts = (
        build_customer_features(orders, cutoff, DAYS_PER_YEAR)
        .groupBy("tenure_days")
        .count()
        .collect()
    )
    if not tenure_counts:
        return DAYS_PER_YEAR
    tenures, counts = zip(*sorted(tenure_counts, reverse=True), strict=True)
    quartile_size = sum(counts) / 4
    p75_tenure = next(
        tenure
        for tenure, cum_count in zip(tenures, accumulate(counts))
        if cum_count >= quartile_size
    )
    return min(DAYS_PER_YEAR, (p75_tenure + 1) // 2)


def build_customer_features(orders: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build features for customers with pre-cutoff orders; `later_orders` covers the next year."""
    return _build_features(orders, cutoff, horizon, F.add_months(F.lit(cutoff), 12))


def build_training_examples(orders: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Build features as of one horizon before the cutoff; `later_orders` covers that horizon."""
    return _build_features(orders, cutoff - timedelta(horizon), horizon, F.lit(cutoff))


def _build_features(
    orders: DataFrame, as_of: date, horizon: int, label_end: Column
) -> DataFrame:
    """Aggregate orders per customer. Only the label, `later_orders`, uses data from `as_of` on."""
    order_date = to_date("order_date")
    age_days = F.when(order_date < as_of, F.datediff(F.lit(as_of), order_date))
    return (
        orders.where(F.col("customer_id").isNotNull() & (order_date < label_end))
        .groupBy("customer_id")
        .agg(
            F.count(age_days).alias("frequency"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(age_days <= horizon).alias("recent_orders"),
            F.count_if(order_date >= as_of).alias("later_orders"),
        )
        .where(F.col("frequency") > 0)
    )


def fit_glm(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    prior: Column,
) -> Column:
    """Fit a generalised linear model and return its prediction as an expression of `features`.

    `family` is "binomial" for a probability or "poisson" for a count. Each iteration of the fit
    is one distributed aggregation over the examples. Falls back to `prior` only when there are
    fewer than two distinct labels, which leaves nothing to fit.
    """
    feature_cols = {f"feature_{i}": feature for i, feature in enumerate(features)}
    training_df, metrics = materialize_with_metrics(
        examples.withColumns(feature_cols).select(
            *feature_cols, label.cast("double").alias("label")
        ),
        varies=F.min("label") < F.max("label"),
    )
    if not metrics["varies"]:
        return prior

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = GeneralizedLinearRegression(
        family=family, regParam=_REGULARISATION, tol=1e-4
    )
    model = regression.fit(assembler.transform(training_df))
    terms = zip(
        (model.intercept, *model.coefficients), (F.lit(1), *features), strict=True
    )
    score = sum(
        feature * round(float(weight), _COEFFICIENT_DIGITS) for weight, feature in terms
    )
    return 1 / (1 + F.exp(-score)) if family == "binomial" else F.exp(score)
