"""Test plan properties that matter at scale: pushdown, pruning, shuffles and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.jobs import all_jobs
from starmart.operators.allocation import allocate
from starmart.operators.asof import asof_join
from starmart.operators.joins import lookup
from starmart.operators.skew import repartition_for_write
from starmart.operators.windows import with_running_aggregates
from starmart.plans.dashboards.stars import read_stored_star
from starmart.plans.warehouse.build import write_star
from starmart.sources.files import write_parquet
from tests.plans import physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def plan_of(spark, sample_source):
    return lambda name: physical_plan(all_jobs()[name](spark, sample_source))


def test_search_predicates_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan_of("order_search"))
    for predicate in (
        "GreaterThanOrEqual(order_date",
        "LessThanOrEqual(total_due",
        "In(status",
    ):
        assert predicate in pushed_filters


def test_star_query_prunes_unused_columns_and_tables(plan_of):
    plan = plan_of("sales_by_region_category")
    assert (
        "struct<sales_order_id:bigint,product_id:bigint,line_total:decimal(38,6)>"
        in plan
    )
    assert "struct<sales_order_id:bigint,territory_id:bigint>" in plan
    assert "raw_customer" not in plan and "md5" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "staging_build",
        "order_text_cleanup",
        "business_rule_violations",
        "sample_percent",
    ],
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("customer_top_orders"))
    assert "TakeOrderedAndProject" in plan_of("order_page")


def test_date_filter_dynamically_prunes_fact_partitions(warehouse, sample_source):
    write_star(warehouse, sample_source)
    date_filter = F.col("date_actual").between(date(2012, 5, 1), date(2012, 5, 31))
    plan = physical_plan(read_stored_star(warehouse).where("date", date_filter).fact)
    assert re.search(r"PartitionFilters: .*dynamicpruningexpression\(order_month", plan)


def test_write_splits_only_skewed_partitions_into_multiple_files(spark, tmp_path):
    month = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 10_000))
    df = spark.range(400_000).withColumns({"month": month, "text": F.md5(F.hex("id"))})
    write_parquet(
        repartition_for_write(df, ["month"], "id"), f"{tmp_path}/out", ["month"]
    )
    assert len(list(tmp_path.glob("out/month=-1/*.parquet"))) > 2
    assert len(list(tmp_path.glob("out/month=7/*.parquet"))) == 1


@pytest.fixture
def skewed(spark, as_if_large):
    """Yield a DataFrame where a third of the rows share one key and time.

    AQE is disabled so that Spark does not mitigate the skew itself.
    """
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    yield spark.range(0, ROW_COUNT, 1, 8).withColumns(
        {"key": skewed_key, "time": skewed_key}
    )
    spark.conf.set("spark.sql.adaptive.enabled", True)
    spark.conf.set("spark.sql.shuffle.partitions", 8)


def make_amounts(df):
    return df.select(
        F.col("id").alias("key"), F.col("id").cast("decimal(9,2)").alias("amount")
    )


OPERATORS = {
    "lookup": lambda df: lookup(df, make_amounts(df), "key"),
    "allocation": lambda df: allocate(df, make_amounts(df), "key", "id", "id"),
    "rank with a hot tie": lambda df: with_running_aggregates(
        df, ["time"], rank="rank"
    ),
    "sum in a hot group": lambda df: with_running_aggregates(
        df, ["id"], by=["key"], sums={"sum": "id"}
    ),
    "as-of join": lambda df: asof_join(
        df, make_amounts(df), "time", "amount", by=["key"]
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_spread_across_partitions(skewed, name):
    result_pdf = (
        OPERATORS[name](skewed).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert len(result_pdf) == ROW_COUNT
    assert result_pdf.task.value_counts().max() < ROW_COUNT / 6
