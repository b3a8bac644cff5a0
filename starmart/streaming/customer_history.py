"""Maintain customer territory history (SCD Type 2), handling late-arriving extract records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.history import build_validity_periods
from starmart.runtime.scratch import materialize
from starmart.sources.frames import create_empty_dataframe
from starmart.sources.tables import stream_table
from starmart.storage.warehouse import Warehouse
from starmart.streaming.batches import start_table_stream

TABLE = "customer_territory_periods"
# A batch with more customers than this touches most buckets anyway.
MAX_IN_FILTER_CUSTOMERS = 10_000


def start_customer_history(
    warehouse: Warehouse, extracts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the territory history from a stream of customer extracts.

    A late record can split a validity period, and only the snapshots within that period show
    where the second half starts. All snapshots are therefore retained, and a customer's periods
    are recomputed whenever that customer appears in a batch. Both tables are upserted by
    customer, so replaying a batch is idempotent.
    """
    snapshots = warehouse.raw.table("customer_sightings")
    history = warehouse.marts.table(TABLE)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            snapshots.drop()
        elif snapshots.exists():
            batch_df = batch_df.unionByName(
                filter_to_batch_customers(snapshots.read(), batch_df)
            )
        affected_df = materialize(batch_df.distinct())
        snapshots.upsert(affected_df, ["customer_id"])
        history.upsert(_build_territory_periods(affected_df), ["customer_id"])

    projected_df = extracts.select("customer_id", "extracted_at", "territory_id")
    return start_table_stream(projected_df, history, apply_batch, interval)


def stream_customer_history(
    spark: SparkSession, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the customer extracts into the territory history table and return it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    extracts = stream_table(spark, source, "customer_extracts")
    start_customer_history(warehouse, extracts).awaitTermination()
    history = warehouse.marts.table(TABLE)
    if not history.exists():
        return _build_territory_periods(create_empty_dataframe(spark, extracts.schema))
    return history.read()


def filter_to_batch_customers(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter to the batch's customers. Small batches use an IN filter to enable bucket pruning."""
    customers = batch_df.select("customer_id").distinct()
    customer_ids = [
        row.customer_id for row in customers.take(MAX_IN_FILTER_CUSTOMERS + 1)
    ]
    if len(customer_ids) > MAX_IN_FILTER_CUSTOMERS:
        return stored_df.join(customers, "customer_id", "semi")
    # Pass the IDs as a single SQL string to avoid one JVM call per ID.
    ids_sql = ", ".join(
        f"{customer_id}L" for customer_id in customer_ids if customer_id is not None
    )
    return stored_df.where(F.expr(f"customer_id IN ({ids_sql or 'NULL'})"))


def _build_territory_periods(snapshots: DataFrame) -> DataFrame:
    return build_validity_periods(
        snapshots, "customer_id", ["territory_id"], "extracted_at"
    )
