"""Build the currency dimension and add its foreign key to sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import nullable_key
from starmart.operators.joins import lookup
from starmart.operators.ranking import first_per_key
from starmart.plans.warehouse.facts import join_order_headers
from starmart.sources.csv_text import read_records
from starmart.sources.frames import create_dataframe
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse

# The currency of all stored amounts, and the default for orders with a null currency_rate_id.
HOME_CURRENCY = "USD"


def dim_currency(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the rate files into `raw.raw_rates` and write one dimension row per currency code."""
    warehouse = warehouse or Warehouse.temporary(spark)
    rates = warehouse.raw.table("raw_rates").replace(
        read_records(spark, source, "rates")
    )
    home_currency = create_dataframe(spark, [(HOME_CURRENCY,)], "currency_code string")
    codes = rates.select("currency_code").dropna().union(home_currency).distinct()
    currencies = codes.select(
        nullable_key("currency_code").alias("currency_key"), "currency_code"
    )
    return warehouse.marts.table("dim_currency").replace(currencies)


def fact_sales_currency(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the currency dimension and return sales lines with their order's currency and rate."""
    warehouse = warehouse or Warehouse.temporary(spark)
    dim_currency(spark, source, warehouse)
    file_order = [F.col("file_name"), F.col("line_no")]
    rates = first_per_key(warehouse.raw["raw_rates"], ["currency_rate_id"], file_order)
    orders = lookup(
        read_table(spark, source, "raw_order_header"),
        rates.select("currency_rate_id", "currency_code", "exchange_rate"),
        "currency_rate_id",
    )
    has_rate_id = F.col("currency_rate_id").isNotNull()
    orders = orders.withColumns(
        {
            "currency_code": F.when(has_rate_id, F.col("currency_code")).otherwise(
                HOME_CURRENCY
            ),
            "exchange_rate": F.when(has_rate_id, F.col("exchange_rate")).otherwise(1.0),
        }
    )
    detail = read_table(spark, source, "raw_order_detail")
    return join_order_headers(detail, orders, "currency_code", "exchange_rate").select(
        *LINE_KEY,
        nullable_key("currency_code").alias("currency_key"),
        "currency_code",
        "exchange_rate",
        F.col("line_total").alias("net_amount"),
    )
