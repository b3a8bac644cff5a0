"""Upsert a change data capture (CDC) stream into the order lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.ranking import first_per_key
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import read_table, stream_table
from starmart.storage.warehouse import Warehouse
from starmart.streaming.batches import start_table_stream

TABLE = "order_lines_current"

# Versions of a line are ordered by these columns, never by arrival order.
_SEQUENCE_COLUMNS = ("modified_date", "update_id")


def start_line_upserts(
    warehouse: Warehouse,
    initial_lines: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Create the table from `initial_lines` if it is absent, then upsert each batch of changes."""
    table = warehouse.marts.table(TABLE)
    if not table.exists():
        table.upsert(
            initial_lines.withColumn("update_id", F.lit(None).cast("bigint")), LINE_KEY
        )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        latest_df = first_per_key(
            batch_df, LINE_KEY, [F.desc(name) for name in _SEQUENCE_COLUMNS]
        )
        table.upsert(latest_df, LINE_KEY, _SEQUENCE_COLUMNS)

    return start_table_stream(changes, table, apply_batch, interval)


def stream_order_line_upsert(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream all available changes into the order lines table and return the result."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = read_table(spark, source, "raw_order_detail")
    changes = stream_table(spark, source, "order_detail_updates")
    start_line_upserts(warehouse, lines, changes).awaitTermination()
    stored_df = warehouse.marts.table(TABLE).read()
    return stored_df.select(
        *LINE_KEY,
        "product_id",
        "order_qty",
        "unit_price",
        "line_total",
        *_SEQUENCE_COLUMNS,
    )
