"""Evaluate the prediction models on a holdout year."""

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.plans.predictions.customers import (
    customer_churn_model,
    customer_lifetime_value,
)
from starmart.plans.predictions.forecast import revenue_forecast
from starmart.sources.schemas import SALES_TABLE_KEYS
from starmart.sources.tables import read_table
from starmart.specs import load_spec_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import write_source

PREDICTION_COLUMNS = {
    revenue_forecast: ("month", "forecast_revenue"),
    customer_churn_model: ("customer_id", "churn_probability"),
    customer_lifetime_value: ("customer_id", "lifetime_value"),
}


def area_under_roc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def test_forecast_outperforms_prior_year_baseline(spark, large_source):
    forecast_pdf = (
        revenue_forecast(spark, large_source).drop("month").toPandas().astype(float)
    )
    mae = forecast_pdf.sub(forecast_pdf.actual_revenue, axis=0).abs().mean()
    assert mae.forecast_revenue < mae.baseline_revenue


def test_forecast_tracks_growth_and_ignores_outlier_order(spark, tmp_path):
    sales = [
        (datetime(year, month, 9), 100 * month * Decimal("1.2") ** (year - 2011))
        for year in range(2011, 2015)
        for month in range(1, 13)
    ]
    orders = [
        {"sales_order_id": order_id, "order_date": order_date, "total_due": amount}
        for order_id, (order_date, amount) in enumerate(
            [*sales, (datetime(2012, 4, 1), 10**9)]
        )
    ]
    source = write_source(tmp_path, {"raw_order_header": orders})
    for row in revenue_forecast(spark, source).collect():
        assert row.forecast_revenue == pytest.approx(float(row.actual_revenue))


def test_forecast_uses_full_history_and_tracks_threefold_growth(spark, tmp_path):
    # December has orders only in the first year, and one outlier order predates the rest by years.
    sales = [
        (datetime(year, month, day), 3 ** (year - 2009))
        for year in range(2009, 2014)
        for month in range(1, 13 if year == 2009 else 12)
        for day in range(1, 5)
    ]
    orders = [
        {"sales_order_id": order_id, "order_date": order_date, "total_due": amount}
        for order_id, (order_date, amount) in enumerate(
            [*sales, (datetime(2001, 12, 1), 77)]
        )
    ]
    rows = revenue_forecast(
        spark, write_source(tmp_path, {"raw_order_header": orders})
    ).collect()
    assert [row.forecast_revenue for row in rows] == pytest.approx([4 * 3**5] * 12)


@pytest.fixture(scope="module")
def one_year_of_history(spark, large_source):
    """Return the sales tables with orders from 2013 onward, plus a few outliers from 2009."""
    tables = {name: read_table(spark, large_source, name) for name in SALES_TABLE_KEYS}
    orders_df = tables["raw_order_header"].where(
        ~F.year("order_date").between(2010, 2012)
    )
    return {**tables, "raw_order_header": orders_df}


def test_churn_model_trains_on_one_year_of_history(spark, one_year_of_history):
    scores_pdf = customer_churn_model(spark, one_year_of_history).toPandas()
    recency_auc = area_under_roc(scores_pdf.recency_days, scores_pdf.churned)
    assert (
        area_under_roc(scores_pdf.churn_probability, scores_pdf.churned)
        > recency_auc - 0.03
    )


def test_orders_are_predicted_from_one_year_of_history(spark, one_year_of_history):
    orders_df = one_year_of_history["raw_order_header"]
    actuals_df = (
        orders_df.where(F.year("order_date") == 2014).groupBy("customer_id").count()
    )
    ltv_df = customer_lifetime_value(spark, one_year_of_history).where(
        "past_orders > 0"
    )
    eval_pdf = ltv_df.join(actuals_df, "customer_id", "left").fillna(0).toPandas()
    assert 0.5 < eval_pdf.expected_orders_next_year.sum() / eval_pdf["count"].sum() < 2
    assert (
        area_under_roc(eval_pdf.expected_orders_next_year, eval_pdf["count"] > 0) > 0.7
    )


def test_churn_risk_increases_with_recency_days_without_training_labels(
    spark, tmp_path
):
    orders = [
        {
            "sales_order_id": day,
            "customer_id": day,
            "order_date": datetime(2013, 12, day),
        }
        for day in (1, 10, 31)
    ]
    scores_df = customer_churn_model(
        spark, write_source(tmp_path, {"raw_order_header": orders})
    )
    first, second, third = (
        row.churn_probability for row in sorted(scores_df.collect())
    )
    assert 1 > first > second > third > 0


def test_churn_model_outperforms_recency_baseline(spark, large_source):
    scores_pdf = customer_churn_model(spark, large_source).toPandas()
    assert scores_pdf.churn_probability.between(0, 1).all()
    recency_auc = area_under_roc(scores_pdf.recency_days, scores_pdf.churned)
    assert (
        area_under_roc(scores_pdf.churn_probability, scores_pdf.churned) > recency_auc
    )


def test_churn_model_is_robust_to_one_off_order_spike(spark, large_source):
    spike_date = F.when(
        F.xxhash64("sales_order_id") % 3 == 0,
        timestamp_ntz_literal(datetime(2013, 5, 5)),
    )
    orders_df = read_table(spark, large_source, "raw_order_header")
    source = {
        "raw_order_header": orders_df.withColumn(
            "order_date", F.coalesce(spike_date, "order_date")
        )
    }
    scores_pdf = customer_churn_model(spark, source).toPandas()
    recency_auc = area_under_roc(scores_pdf.recency_days, scores_pdf.churned)
    assert (
        area_under_roc(scores_pdf.churn_probability, scores_pdf.churned) > recency_auc
    )


def test_predicted_orders_outperform_historical_yearly_average(spark, large_source):
    orders_df = read_table(spark, large_source, "raw_order_header")
    actuals_df = (
        orders_df.where(F.year("order_date") == 2014).groupBy("customer_id").count()
    )
    ltv_df = customer_lifetime_value(spark, large_source).where("past_orders > 0")
    eval_pdf = ltv_df.join(actuals_df, "customer_id", "left").fillna(0).toPandas()
    predicted = eval_pdf.expected_orders_next_year
    actual = eval_pdf["count"]
    assert (predicted - actual).abs().mean() < (
        eval_pdf.past_orders / 3 - actual
    ).abs().mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_holdout_orders_do_not_leak_into_predictions(spark, sample_source, job):
    tables = {name: read_table(spark, sample_source, name) for name in SALES_TABLE_KEYS}
    train_df = (
        tables["raw_order_header"].where(F.year("order_date") < 2014).repartition(3)
    )
    predictions_df = job(spark, {**tables, "raw_order_header": train_df})
    assert_same_rows(
        predictions_df.select(*PREDICTION_COLUMNS[job]),
        job(spark, tables).select(*PREDICTION_COLUMNS[job]),
    )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
@pytest.mark.parametrize("source", ["messy_source", "empty_source"])
def test_predictions_are_always_finite(spark, request, job, source):
    predictions = job(spark, request.getfixturevalue(source)).toPandas()[
        PREDICTION_COLUMNS[job][1]
    ]
    assert np.isfinite(predictions.astype(float)).all()


@pytest.mark.parametrize(
    ("job", "observed"),
    [
        (revenue_forecast, "observed_monthly_revenue"),
        (customer_churn_model, "observed_churn"),
    ],
)
def test_observed_columns_match_sql_spec(spark, messy_source, job, observed):
    result_df = job(spark, messy_source).drop(PREDICTION_COLUMNS[job][1])
    assert_matches_sql(result_df, load_spec_sql(observed), messy_source)
