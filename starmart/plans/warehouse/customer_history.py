"""A Type 2 slowly changing dimension (SCD2) that tracks each customer's territory history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.keys import surrogate_key
from starmart.operators.history import merge_snapshots, build_validity_periods
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse

TABLE = "dim_customer_territory"
TRACKED_COLUMNS = ("territory_id",)


def customer_territory_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the territory history table, or merge in extracts newer than its watermark.

    All pending extracts are merged in one pass. The new watermark is committed atomically
    with the data, so an interrupted run leaves the table unchanged.
    """
    table = (warehouse or Warehouse.temporary(spark)).marts.table(TABLE)
    extracts = read_table(spark, source, "customer_extracts")
    if watermark := table.notes().get("loaded_until"):
        is_new = F.col("extracted_at") > timestamp_ntz_literal(
            datetime.fromisoformat(watermark)
        )
        extracts = extracts.where(is_new)
    new_watermark = extracts.agg(F.max("extracted_at")).first()[0]

    if not table.exists():
        history = build_validity_periods(
            extracts, "customer_id", TRACKED_COLUMNS, "extracted_at"
        )
    elif new_watermark:
        history = merge_snapshots(
            table.read(), extracts, "customer_id", TRACKED_COLUMNS, "extracted_at"
        )
    else:
        return table.read()
    versions = history.select(
        "customer_id",
        "valid_from",
        "valid_to",
        *TRACKED_COLUMNS,
        F.col("valid_to").isNull().alias("is_current"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("customer_id", "valid_from").alias("version_key"),
    )
    return table.replace(
        versions, loaded_until=new_watermark and new_watermark.isoformat()
    )
