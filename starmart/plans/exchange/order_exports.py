"""Export orders as CSV or JSON for downstream systems and read the exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numbers import integer_divide
from starmart.operators.windows import with_running_aggregates
from starmart.runtime.scratch import create_scratch_folder
from starmart.sources.tables import Source, read_table
from starmart.storage.exports import export, read_export


def csv_export_reload(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Export all order columns as CSV and read the main columns back from the export."""
    path = path or create_scratch_folder(spark, "orders-csv")
    export(read_table(spark, source, "raw_order_header"), path, "csv")
    return read_export(spark, path).select(
        "sales_order_id",
        "order_date",
        "ship_date",
        "status",
        "online_order_flag",
        "purchase_order_number",
        "customer_id",
        "total_due",
        "comment",
    )


def json_order_documents(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    max_lines: int | None = None,
) -> DataFrame:
    """Export one JSON document per order, with nested charges and lines, and read them back.

    Each document is a single row, which cannot exceed 2 GB. For larger orders, set `max_lines`
    to split the lines across multiple documents, numbered from 0 in `part`.
    """
    path = path or create_scratch_folder(spark, "orders-json")
    header = read_table(spark, source, "raw_order_header").select(
        "sales_order_id",
        "order_date",
        "customer_id",
        "comment",
        F.struct("sub_total", "tax_amt", "freight").alias("charges"),
    )
    lines = _build_line_arrays(read_table(spark, source, "raw_order_detail"), max_lines)
    documents = header.join(lines, "sales_order_id", "left").withColumn(
        "order_lines", F.coalesce("order_lines", F.array())
    )
    export(documents.fillna({"part": 0}) if max_lines else documents, path, "json")
    return read_export(spark, path)


def _build_line_arrays(detail: DataFrame, max_lines: int | None) -> DataFrame:
    """Collect an `order_lines` array, sorted by line ID, for each order or order `part`."""
    group_keys = [F.col("sales_order_id")]
    if max_lines:
        detail = with_running_aggregates(
            detail, ["sales_order_detail_id"], by=["sales_order_id"], rank="line"
        )
        group_keys.append(integer_divide(F.col("line") - 1, max_lines).alias("part"))
    line = F.struct("sales_order_detail_id", "product_id", "order_qty", "line_total")
    return detail.groupBy(group_keys).agg(
        F.sort_array(F.collect_list(line)).alias("order_lines")
    )
