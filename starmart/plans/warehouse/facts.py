"""Build the sales star schema's line-grain and order-grain fact tables from staging models.

Dimension keys are hashed from natural keys, so building a fact table requires no dimension joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.dates import month_start
from starmart.functions.keys import nullable_key, surrogate_key
from starmart.functions.numbers import zero_fill_columns
from starmart.operators.allocation import allocate
from starmart.operators.joins import lookup
from starmart.operators.skew import repartition_for_write
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source

# Hashed date keys do not sort chronologically, so fact tables are partitioned by this extra column.
PARTITION_COLUMN = "order_month"

SALES_HEADER_COLUMNS = (
    "order_date",
    "customer_id",
    "territory_id",
    "sales_person_id",
    "sales_order_number",
    "status_name",
    "is_online",
)


def join_order_headers(
    detail: DataFrame, header: DataFrame, *header_columns: str
) -> DataFrame:
    """Inner join order lines to their headers, adding the given header columns."""
    orders = header.select("sales_order_id", *header_columns)
    return lookup(detail, orders, "sales_order_id", "inner")


def sales_fact(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Return one row per order line with a matching header, repartitioned for writing by month."""
    lines = _partition_by_month(
        build_sales_lines(detail, header), "sales_order_detail_id"
    )
    return lines.select(*sales_fact_columns(), PARTITION_COLUMN)


def build_sales_lines(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Enrich staged order lines with the header columns required by `sales_fact_columns`."""
    return join_order_headers(detail, header, *SALES_HEADER_COLUMNS)


def sales_fact_columns() -> list[ColumnOrName]:
    """Return the five dimension keys, order line fields, and gross, discount and net amounts."""
    date_key, customer_key, territory_key, sales_person_key = _order_dimension_keys()
    return [
        date_key,
        customer_key,
        surrogate_key("product_id").alias("product_key"),
        territory_key,
        sales_person_key,
        *LINE_KEY,
        "sales_order_number",
        F.col("status_name").alias("order_status"),
        "is_online",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
        *line_amounts(),
    ]


def line_amounts() -> list[Column]:
    """Return gross, discount and net amounts, derived only from staged order line columns."""
    gross = F.col("unit_price") * F.col("order_qty")
    return [
        gross.alias("gross_amount"),
        _discount_amount(gross, F.col("unit_price_discount")).alias("discount_amount"),
        F.col("line_total").alias("net_amount"),
    ]


def order_fact(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Return one row per order, so that freight and tax can be summed without double counting."""
    order_totals = detail.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("line_total").alias("net_amount"),
    )
    return _partition_by_month(
        header.join(order_totals, "sales_order_id", "left"), "sales_order_id"
    ).select(
        "sales_order_id",
        *_order_dimension_keys(),
        "subtotal_amount",
        "tax_amount",
        "freight_amount",
        "total_amount",
        *zero_fill_columns("line_count", "units", "net_amount"),
        PARTITION_COLUMN,
    )


def freight_tax_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each order's freight and tax to its lines in proportion to their line totals."""
    staging = build_staging_tables(spark, source)
    charges = staging["order_header"].select(
        "sales_order_id",
        F.col("freight_amount").alias("allocated_freight"),
        F.col("tax_amount").alias("allocated_tax"),
    )
    lines = staging["order_detail"].select(*LINE_KEY, "product_id", "line_total")
    allocations = allocate(
        lines, charges, "sales_order_id", "line_total", "sales_order_detail_id"
    )
    return allocations.drop("line_total")


def _partition_by_month(rows: DataFrame, row_id_column: str) -> DataFrame:
    """Add the partition column and repartition for writing, before hashed keys widen the rows."""
    rows_with_month = rows.withColumn(PARTITION_COLUMN, month_start("order_date"))
    return repartition_for_write(rows_with_month, [PARTITION_COLUMN], row_id_column)


def _order_dimension_keys() -> list[Column]:
    """Return required date and customer keys, and nullable territory and salesperson keys."""
    return [
        surrogate_key("order_date").alias("date_key"),
        surrogate_key("customer_id").alias("customer_key"),
        nullable_key("territory_id").alias("territory_key"),
        nullable_key("sales_person_id").alias("sales_person_key"),
    ]


def _discount_amount(gross: Column, rate: Column) -> Column:
    """Multiply gross by rate, keeping eight decimal places (a plain product keeps only six).

    Casting the rate to decimal(12,4) leaves enough precision for the full scale. If the rate
    overflows that type, its integer and fractional parts are multiplied separately.
    """
    fractional_part = (rate % 1).cast("decimal(4,4)")
    overflow_fallback = (gross * (rate - fractional_part)).cast(
        "decimal(33,4)"
    ) + gross * fractional_part
    return F.coalesce(gross * rate.try_cast("decimal(12,4)"), overflow_fallback)
