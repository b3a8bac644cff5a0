"""Archive orders as partitioned Parquet files and extract orders from the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.numbers import mean, money_sum
from starmart.operators.skew import repartition_for_write
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.schemas import TABLE_SCHEMAS
from starmart.storage.warehouse import Warehouse


def archive_orders(orders: DataFrame, path: str) -> None:
    """Write orders to a new folder, partitioned by year and quarter."""
    partition_cols = {"year": F.year("order_date"), "quarter": F.quarter("order_date")}
    repartitioned = repartition_for_write(
        orders.withColumns(partition_cols), list(partition_cols), "sales_order_id"
    )
    write_parquet(repartitioned, path, list(partition_cols))


def extract_recent_orders(warehouse: Warehouse, path: str, since: date) -> DataFrame:
    """Load archived orders on or after `since` into `raw.recent_orders` and aggregate by status.

    Any directory layout is supported. Predicate pushdown uses Parquet statistics to skip files
    that contain only earlier orders.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS["raw_order_header"])
    archive = read_parquet(warehouse.spark, f"{path}/**/*.parquet", schema)
    recent = archive.where(F.col("order_date") >= timestamp_ntz_literal(since))
    stored = warehouse.raw.table("recent_orders").replace(recent)
    return stored.groupBy("status").agg(
        F.count("*").alias("order_count"),
        money_sum("total_due").alias("revenue"),
        mean("total_due").alias("avg_amount"),
        F.min("order_date").alias("first_order"),
    )
