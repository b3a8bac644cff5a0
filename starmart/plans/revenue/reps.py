"""Sales rep performance against quota."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import zero_if_null, ratio, zero_fill_columns
from starmart.runtime.scratch import materialize
from starmart.sources.tables import Source, read_table


def rep_quota_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rep's net sales and quota attainment for every year with any sales."""
    orders = (
        read_table(spark, source, "raw_order_detail")
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("net_amount"))
        .join(read_table(spark, source, "raw_order_header"), "sales_order_id")
    )
    sales = materialize(
        orders.dropna(subset="order_date")
        .groupBy("sales_person_id", F.year("order_date").alias("year"))
        .agg(F.count("*").alias("order_count"), F.sum("net_amount").alias("net_amount"))
    )
    years = sales.agg(F.collect_set("year")).first()[0]
    quotas = read_table(spark, source, "raw_sales_person").select(
        F.col("business_entity_id").alias("sales_person_id"),
        F.explode(F.lit(years).cast("array<int>")).alias("year"),
        "sales_quota",
    )
    return sales.join(quotas, ["sales_person_id", "year"], "right").select(
        "sales_person_id",
        "year",
        *zero_fill_columns("order_count", "net_amount"),
        "sales_quota",
        ratio(zero_if_null("net_amount"), "sales_quota").alias("attainment"),
    )
