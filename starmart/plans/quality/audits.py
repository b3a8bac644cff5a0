"""Run the data quality suites. Every check runs, even if others fail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import CheckRun, Suite, broken_rules
from starmart.plans.quality import suites
from starmart.plans.warehouse.build import get_or_build_warehouse
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse


def audit(
    warehouse: Warehouse, name: str, tables: Mapping[str, DataFrame], suite: Suite
) -> DataFrame:
    """Run a suite, write failing rows to `audit.<name>_failures` and return counts per check."""
    run = CheckRun(tables, suite)
    warehouse.audit.table(f"{name}_failures").replace(run.failing_rows())
    return run.report()


def raw_key_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the primary keys of the raw customer and person tables before any model is built."""
    tables = {name: read_table(spark, source, name) for name in suites.RAW_CHECKS}
    return audit(
        warehouse or Warehouse.temporary(spark), "raw", tables, suites.RAW_CHECKS
    )


def master_data_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the staged customers, people, products, categories, territories and sales reps."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return audit(
        warehouse,
        "master_data",
        build_staging_tables(spark, source),
        suites.MASTER_DATA_CHECKS,
    )


def order_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate staged orders and lines: primary keys, required values, foreign keys and ranges."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return audit(
        warehouse, "order", build_staging_tables(spark, source), suites.ORDER_CHECKS
    )


def mart_checks(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the stored star schema, building it from the source first if any mart is missing."""
    warehouse = get_or_build_warehouse(spark, source, warehouse)
    return audit(warehouse, "mart", warehouse.marts, suites.MART_CHECKS)


def business_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders and products that violate a business rule, with one row per violation."""
    staging = build_staging_tables(spark, source)
    order_violations = broken_rules(
        staging["order_header"], "sales_order_id", suites.ORDER_RULES
    )
    return order_violations.unionByName(
        broken_rules(staging["product"], "product_id", suites.PRODUCT_RULES)
    )
