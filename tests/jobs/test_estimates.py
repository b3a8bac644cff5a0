"""Tests that sampling and approximate aggregations stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month
from starmart.operators.distributions import QUARTILES
from starmart.plans.orders.browse import sample_fixed_count, sample_percent
from starmart.plans.orders.distribution import (
    approx_distinct_customers,
    approx_order_quartiles,
)
from starmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import write_source


@pytest.fixture
def huge_amounts(spark, tmp_path):
    """Write orders with amounts of up to 19 digits, many indistinguishable as doubles."""
    maxima = {
        None: Decimal("999999999999999.9999"),
        1: Decimal("1234567890123.4567"),
        2: Decimal(5),
    }
    offsets = [Decimal(step).scaleb(-4) for step in range(900)]
    amounts = [
        (key, maximum - offset) for key, maximum in maxima.items() for offset in offsets
    ]
    orders = [
        {"sales_order_id": order_id, "territory_id": territory_id, "total_due": amount}
        for order_id, (territory_id, amount) in enumerate(amounts)
    ]
    return write_source(tmp_path, {"raw_order_header": orders})


@pytest.fixture(params=["large_source", "messy_source", "empty_source", "huge_amounts"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_group_values_within_rank_tolerance(spark, source):
    orders = read_table(spark, source, "raw_order_header").dropna(subset="total_due")
    sorted_values = F.sort_array(F.collect_list("total_due"))
    groups = dict(orders.groupBy("territory_id").agg(sorted_values).collect())
    estimates = approx_order_quartiles(spark, source).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.territory_id]
        assert row.order_count == len(values)
        tolerance = 0.001 * len(values) + 1
        for name, fraction in QUARTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance
            )


def test_approx_distinct_customers_is_within_five_percent(spark, source):
    month = format_year_month("order_date")
    exact_df = (
        read_table(spark, source, "raw_order_header")
        .dropna(subset="order_date")
        .withColumn(
            "period", F.explode(F.array(month, month.substr(1, 4), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    for row in (
        approx_distinct_customers(spark, source)
        .join(exact_df, "period", "full")
        .collect()
    ):
        assert row.order_count == row.orders
        assert abs(row.approx_customers - row.customers) <= 0.05 * row.customers + 2


def test_fixed_count_sample_depends_on_seed_not_partitioning(spark, sample_source):
    orders = read_table(spark, sample_source, "raw_order_header")
    sample = sample_fixed_count(spark, sample_source)
    assert (
        sample.intersect(orders.select(sample.columns)).count() == sample.count() == 10
    )
    assert_same_rows(
        sample_fixed_count(spark, {"raw_order_header": orders.repartition(5)}), sample
    )
    assert sample.intersect(sample_fixed_count(spark, sample_source, seed=1)).isEmpty()


def test_fixed_count_sample_is_evenly_distributed(spark, large_source):
    orders = read_table(spark, large_source, "raw_order_header")
    median_id = orders.agg(F.median("sales_order_id")).first()[0]
    sample = sample_fixed_count(spark, large_source, count=1000)
    assert 430 < sample.where(F.col("sales_order_id") < median_id).count() < 570


def test_percent_sample_selects_ten_percent_of_each_subset(spark, large_source):
    lines = read_table(spark, large_source, "raw_order_detail")
    sample = sample_percent(spark, large_source)
    median_id, hot_product_id = lines.agg(
        F.median("sales_order_id"), F.mode("product_id")
    ).first()
    below_median = F.col("sales_order_id") < median_id
    for predicate in (
        F.lit(True),
        below_median,
        ~below_median,
        F.col("product_id") == hot_product_id,
    ):
        row_count = lines.where(predicate).count()
        assert (
            abs(sample.where(predicate).count() - row_count / 10)
            <= 1.5 * math.sqrt(row_count) + 1
        )
    assert sample.exceptAll(lines.select(sample.columns)).isEmpty()
