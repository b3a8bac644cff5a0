"""Star schemas for the sales fact and its five dimensions, built from marts or source tables.

Each star exposes the measures `net_amount` and `line_count` and the dimensions date, customer,
product, sales_person and territory, so the same query can run against any of them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month, month_start
from starmart.functions.numbers import sum_columns
from starmart.operators.star import Star
from starmart.plans.warehouse import facts
from starmart.plans.warehouse.facts import PARTITION_COLUMN
from starmart.plans.warehouse.marts import DIMENSION_KEYS, DIMENSIONS
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import LazyTables, Source
from starmart.storage.warehouse import Warehouse

MEASURES = ("net_amount", "line_count")
# Default date range for the dashboard.
FIRST_DAY = date(2011, 7, 1)
LAST_DAY = date(2014, 6, 30)

# Maps each dimension to its mart and the natural key hashed to produce its surrogate key.
_DIMENSIONS = {
    "date": ("dim_date", "date_actual"),
    "customer": ("dim_customer", "customer_id"),
    "product": ("dim_product", "product_id"),
    "sales_person": ("dim_sales_person", "sales_person_id"),
    "territory": ("dim_sales_territory", "territory_id"),
}


def get_sales_star(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    *,
    by_product: bool = True,
) -> Star:
    """Read the star schema from the warehouse if provided, otherwise build it from the source."""
    return (
        read_stored_star(warehouse)
        if warehouse
        else build_live_star(spark, source, by_product=by_product)
    )


def read_stored_star(warehouse: Warehouse) -> Star:
    """Read the stored marts as a star schema joined on surrogate keys."""

    def read_dimension(name: str) -> DataFrame:
        df = warehouse.marts[_DIMENSIONS[name][0]]
        if name == "date":
            df = df.withColumn(PARTITION_COLUMN, month_start("date_actual"))
            return df.withColumn("year_month", format_year_month("date_actual"))
        return df

    join_keys = {
        name: (DIMENSION_KEYS[mart],) for name, (mart, _) in _DIMENSIONS.items()
    }
    # Include the partition column in the join key so date filters prune fact table partitions.
    join_keys["date"] += (PARTITION_COLUMN,)
    fact = warehouse.marts["fact_sales"].withColumn("line_count", F.lit(1))
    return Star(fact, MEASURES, LazyTables(_DIMENSIONS, read_dimension), join_keys)


def build_live_star(
    spark: SparkSession, source: Source, *, by_product: bool = True
) -> Star:
    """Build the star schema on demand, joining on natural keys to avoid hashing every order line.

    Queries that do not need the product dimension can pass `by_product=False` to aggregate lines
    per order before joining to the order headers.
    """
    staging = build_staging_tables(spark, source)
    detail = staging["order_detail"]
    header = staging["order_header"]
    date_key = F.col("order_date").alias("date_actual")
    dimension_keys = [date_key, "customer_id", "sales_person_id", "territory_id"]
    line_count = F.lit(1).alias("line_count")
    if by_product:
        columns = [
            *facts.sales_fact_columns(),
            *dimension_keys,
            "product_id",
            line_count,
        ]
        fact = facts.build_sales_lines(detail, header).select(columns)
    else:
        lines = detail.select("sales_order_id", *facts.line_amounts(), line_count)
        orders = lines.groupBy("sales_order_id").agg(*sum_columns(*MEASURES))
        fact = orders.join(
            header.select("sales_order_id", *dimension_keys), "sales_order_id"
        )
    dimensions = LazyTables(
        _DIMENSIONS, lambda name: DIMENSIONS[_DIMENSIONS[name][0]].rows(spark, staging)
    )
    join_keys = {name: (natural_key,) for name, (_, natural_key) in _DIMENSIONS.items()}
    return Star(fact, MEASURES, dimensions, join_keys)
