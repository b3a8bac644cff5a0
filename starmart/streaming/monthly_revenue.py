"""Incrementally aggregate revenue by month and region from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import month_start
from starmart.functions.numbers import sum_columns
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import Source, stream_table
from starmart.storage.warehouse import Warehouse
from starmart.streaming.batches import start_table_stream

TABLE = "monthly_region_revenue"
_TOTALS_SCHEMA = (
    "month date, region_group string, line_count bigint, net_amount decimal(38,6)"
)


def start_monthly_revenue(
    warehouse: Warehouse, source: Source, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Add each batch of lines to the totals, looking up orders and territories in the source.

    Addition is not idempotent, so the last batch ID is committed together with the totals, and
    any batch replayed after a restart is skipped.
    """
    table = warehouse.marts.create_table(TABLE, _TOTALS_SCHEMA)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.notes().get("last_batch", -1):
            return
        staging = build_staging_tables(warehouse.spark, source)
        # New lines mostly belong to recent orders, so this range prunes most of the header scan.
        min_id, max_id = batch_df.agg(
            F.min("sales_order_id"), F.max("sales_order_id")
        ).first()
        headers = staging["order_header"].where(
            F.col("sales_order_id").between(min_id, max_id)
        )
        measures = batch_df.withColumns(
            {"line_count": F.lit(1), "net_amount": F.col("line_total")}
        )
        orders = _sum_by(measures, "sales_order_id").join(headers, "sales_order_id")
        orders_with_month = orders.withColumn("month", month_start("order_date"))
        totals = (
            _sum_by(orders_with_month, "month", "territory_id")
            .join(staging["territory"], "territory_id", "left")
            .unionByName(table.read(), allowMissingColumns=True)
        )
        table.replace(_sum_by(totals, "month", "region_group"), last_batch=batch_id)

    return start_table_stream(
        lines.select("sales_order_id", "line_total"), table, apply_batch, interval
    )


def stream_monthly_revenue(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the order lines into the revenue table and return the totals by month and region."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = stream_table(spark, source, "raw_order_detail")
    start_monthly_revenue(warehouse, source, lines).awaitTermination()
    return warehouse.marts.table(TABLE).read()


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*sum_columns("line_count", "net_amount"))
