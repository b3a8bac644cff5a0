"""Incrementally load the sales fact table from weekly extracts of changed order lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.ranking import first_per_key
from starmart.plans.warehouse.facts import (
    SALES_HEADER_COLUMNS,
    sales_fact_columns,
    build_sales_lines,
)
from starmart.plans.warehouse.staging import SALES_MODELS, build_staging_tables
from starmart.runtime.scratch import materialize
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source, read_table
from starmart.storage.catalog import Layout
from starmart.storage.tables import StoredTable
from starmart.storage.warehouse import Warehouse

TABLE = "fact_sales_incremental"


def fact_sales_incremental(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a full load if the fact table is missing, then merge each change extract in order.

    Reruns are idempotent: merged extracts have no rows past the high watermark and are skipped.
    """
    table = (warehouse or Warehouse.temporary(spark)).marts.table(TABLE)
    staging = build_staging_tables(spark, source)
    if not table.exists():
        _run_full_load(table, staging["order_detail"], staging["order_header"])

    updates = read_table(spark, source, "order_detail_updates").dropna(
        subset="modified_date"
    )
    watermark = get_high_watermark(table)
    header = _get_changed_order_headers(
        _filter_changed_after(updates, watermark), staging["order_header"]
    )
    extracts = updates.groupBy("extract_no").agg(F.max("modified_date")).collect()
    for extract_no, max_modified_date in sorted(extracts):
        if watermark is None or max_modified_date > watermark:
            changes = updates.where(F.col("extract_no") == extract_no)
            merge_changed_lines(table, changes, header, after=watermark)
            watermark = get_high_watermark(table)

    return table.read().select(
        *LINE_KEY,
        "sales_order_number",
        "order_qty",
        "unit_price",
        "gross_amount",
        "net_amount",
        "modified_at",
    )


def get_high_watermark(table: StoredTable) -> datetime | None:
    """Return the maximum `modified_at` in the table.

    Each batch is newer than all previous ones, so only the last non-empty batch has to be read.
    """
    batch_watermarks = (
        batch.agg(F.max("modified_at")).first()[0] for batch in table.batches()[::-1]
    )
    return next(filter(None, batch_watermarks), None)


def merge_changed_lines(
    table: StoredTable, changes: DataFrame, header: DataFrame, after: datetime | None
) -> None:
    """Upsert the latest version of each line that was changed strictly `after` the given time."""
    changes = _filter_changed_after(changes, after)
    latest_changes = first_per_key(
        changes, LINE_KEY, [F.desc("modified_date"), F.desc("update_id")]
    )
    lines = build_sales_lines(
        SALES_MODELS["order_detail"].apply(latest_changes), header
    )
    table.upsert(_build_fact_rows(lines), LINE_KEY)


def _run_full_load(table: StoredTable, detail: DataFrame, header: DataFrame) -> None:
    """Load all order lines, shuffling them into buckets before the hashed keys widen the rows."""
    layout = Layout(bucket_by=LINE_KEY).sized_for(detail)
    lines = layout.in_buckets(build_sales_lines(detail, header))
    table.upsert(_build_fact_rows(lines), LINE_KEY, buckets=layout.buckets)


def _filter_changed_after(changes: DataFrame, after: datetime | None) -> DataFrame:
    return (
        changes
        if after is None
        else changes.where(F.col("modified_date") > timestamp_ntz_literal(after))
    )


def _get_changed_order_headers(changes: DataFrame, header: DataFrame) -> DataFrame:
    """Materialize the changed orders' headers once to avoid shuffling all orders per extract."""
    changed_headers = header.join(
        changes.select("sales_order_id").distinct(), "sales_order_id", "semi"
    )
    return materialize(changed_headers.select("sales_order_id", *SALES_HEADER_COLUMNS))


def _build_fact_rows(lines: DataFrame) -> DataFrame:
    return lines.select(
        *sales_fact_columns(), F.col("source_modified_at").alias("modified_at")
    )
