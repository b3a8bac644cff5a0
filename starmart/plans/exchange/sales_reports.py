"""File-based sales analysis: read CSV tables and export three reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month
from starmart.functions.numbers import round_decimal
from starmart.operators.profiling import summarise_tables
from starmart.operators.ranking import order_by_measure_desc
from starmart.operators.reshape import union_with_label
from starmart.plans.products.catalog import with_category, with_product_name
from starmart.runtime.scratch import materialize, create_scratch_folder
from starmart.runtime.threads import for_each_table
from starmart.sources.tables import Source, read_table
from starmart.storage.exports import export, read_export

# The input tables, with the columns that the reports use.
INPUT_COLUMNS = {
    "raw_order_header": ["sales_order_id", "order_date", "customer_id", "total_due"],
    "raw_order_detail": ["sales_order_id", "product_id", "order_qty", "line_total"],
    "raw_product": ["product_id", "name", "product_subcategory_id"],
    "raw_subcategory": ["product_subcategory_id", "product_category_id", "name"],
    "raw_category": ["product_category_id", "name"],
}
REPORT_FORMATS = {
    "monthly_revenue": "csv",
    "category_analysis": "parquet",
    "top_products": "json_array",
}


def export_sales_reports(
    spark: SparkSession,
    source: Source,
    report_folder: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Export monthly revenue as CSV, categories as Parquet and top products as a JSON array.

    Returns the union of the three reports, read back from their exports. A fourth export,
    `input_quality`, counts the rows in each input and the orders with a null customer or
    duplicate ID.
    """
    report_folder = report_folder or create_scratch_folder(spark, "reports")

    def load_table(name: str) -> DataFrame:
        # Materialize each input: several reports read it, and CSV parsing is the most expensive step.
        return materialize(read_table(spark, source, name).select(INPUT_COLUMNS[name]))

    tables = for_each_table(spark, INPUT_COLUMNS, load_table)
    reports = {
        **_build_reports(tables, top_n),
        "input_quality": _profile_inputs(tables),
    }
    formats = {**REPORT_FORMATS, "input_quality": "csv"}
    for_each_table(
        spark,
        reports,
        lambda name: export(reports[name], f"{report_folder}/{name}", formats[name]),
    )
    exported = {
        name: read_export(spark, f"{report_folder}/{name}") for name in REPORT_FORMATS
    }
    labelled = {
        name: df.toDF("label", *df.columns[1:]) for name, df in exported.items()
    }
    return union_with_label(labelled, "report").select(
        "report", "label", "order_count", "units", "revenue"
    )


def _build_reports(tables: Mapping[str, DataFrame], top_n: int) -> dict[str, DataFrame]:
    lines = tables["raw_order_detail"]
    line_metrics = [
        F.count_distinct("sales_order_id").alias("order_count"),
        F.sum("order_qty").alias("units"),
        round_decimal(F.sum("line_total")).alias("revenue"),
    ]
    monthly_revenue = (
        tables["raw_order_header"]
        .groupBy(format_year_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            round_decimal(F.sum("total_due")).alias("revenue"),
        )
    )
    categories = (
        with_category(lines, tables).groupBy("category_name").agg(*line_metrics)
    )
    products = (
        with_product_name(lines, tables).groupBy("product_name").agg(*line_metrics)
    )
    return {
        "monthly_revenue": monthly_revenue.orderBy(F.asc_nulls_last("month")),
        "category_analysis": categories,
        "top_products": products.orderBy(
            order_by_measure_desc("revenue", "product_name")
        ).limit(top_n),
    }


def _profile_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    def build_metrics(table: DataFrame) -> dict[str, Column]:
        if table is not tables["raw_order_header"]:
            return {"row_count": F.count("*")}
        return {
            "row_count": F.count("*"),
            "null_customers": F.count("*") - F.count("customer_id"),
            "repeated_order_ids": F.count("sales_order_id")
            - F.count_distinct("sales_order_id"),
        }

    return summarise_tables(tables, build_metrics)
