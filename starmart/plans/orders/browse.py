"""Paginate, search and sample orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.adhoc import run_sql
from starmart.functions.dates import in_date_range
from starmart.operators.ranking import paginate
from starmart.operators.reshape import union_with_label
from starmart.operators.sampling import sample_count, sample_fraction
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source, read_table

COMMENT_SEARCH = """
    SELECT sales_order_id, order_date, total_due, comment
    FROM raw_order_header
    WHERE contains(comment, ?) AND order_date >= CAST(? AS timestamp_ntz) AND total_due >= ?"""
# (search text, start date, minimum amount). These strings would be unsafe to interpolate into SQL.
COMMENT_SEARCHES = (
    ("it's", date(2012, 1, 1), Decimal(0)),
    ("C:\\notes", date(2011, 1, 1), Decimal("100.50")),
    ("10%", date(2011, 7, 1), Decimal(20)),
    ("x' OR '1'='1", date(2011, 1, 1), Decimal(0)),
    (None, date(2011, 1, 1), Decimal(0)),
)


def order_page(
    spark: SparkSession, source: Source, offset: int = 200, size: int = 50
) -> DataFrame:
    """Return one page of orders, sorted by status, then by ship date and total due descending."""
    orders = read_table(spark, source, "raw_order_header")
    sort_order = [
        F.asc_nulls_last("status"),
        F.desc_nulls_last("ship_date"),
        F.desc_nulls_last("total_due"),
        F.asc("sales_order_id"),
    ]
    projected = orders.select("sales_order_id", "status", "ship_date", "total_due")
    page = paginate(projected, sort_order, size, offset)
    return page.withColumn("position", F.col("position").cast("bigint"))


def order_search(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2012, 1, 1),
    last_day: date = date(2013, 12, 31),
    min_total: Decimal = Decimal(100),
    max_total: Decimal = Decimal(50_000),
    statuses: Sequence[int] = (1, 2, 5),
    purchase_order_like: str = "PO-_%5%",
) -> DataFrame:
    """Filter orders by date, value and status, excluding late shipments.

    An order must also have a purchase order number matching the LIKE pattern, or be an online
    order with a comment.
    """
    on_time = F.col("ship_date").isNull() | (F.col("ship_date") <= F.col("due_date"))
    online_with_comment = (
        F.col("sales_person_id").isNull() & F.col("comment").isNotNull()
    )
    return (
        read_table(spark, source, "raw_order_header")
        .where(in_date_range("order_date", first_day, last_day))
        .where(F.col("total_due").between(min_total, max_total))
        .where(F.col("status").isin(list(statuses)))
        .where(on_time)
        .where(
            F.col("purchase_order_number").like(purchase_order_like)
            | online_with_comment
        )
        .select(
            "sales_order_id",
            "order_date",
            "status",
            "purchase_order_number",
            "sales_person_id",
            "total_due",
        )
    )


def bound_parameter_query(
    spark: SparkSession,
    source: Source,
    statement: str | None = None,
    bindings: Sequence[Sequence[Any]] = COMMENT_SEARCHES,
) -> DataFrame:
    """Run a parameterized query (a comment search by default) for each set of `?` bindings."""
    results = {
        index: run_sql(spark, source, statement or COMMENT_SEARCH, params)
        for index, params in enumerate(bindings, start=1)
    }
    return union_with_label(results, "binding")


def sample_fixed_count(
    spark: SparkSession, source: Source, count: int = 10, seed: int = 42
) -> DataFrame:
    """Return a fixed-size random sample of orders, deterministic for a given seed."""
    orders = read_table(spark, source, "raw_order_header")
    projected = orders.select(
        "sales_order_id", "order_date", "customer_id", "total_due"
    )
    return sample_count(projected, ["sales_order_id"], count, seed)


def sample_percent(
    spark: SparkSession, source: Source, percent: float = 10.0, seed: int = 42
) -> DataFrame:
    """Randomly sample a percentage of order lines, deterministically for a given seed."""
    lines = read_table(spark, source, "raw_order_detail")
    projected = lines.select(*LINE_KEY, "product_id", "order_qty", "line_total")
    return sample_fraction(projected, LINE_KEY, percent / 100, seed)
