"""Quarantine invalid source rows and publish a warehouse that passes all data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import reconcile
from starmart.operators.joins import lookup
from starmart.operators.profiling import summarise_tables
from starmart.operators.quarantine import (
    INHERITED,
    OWN,
    flag_violations,
    find_violations,
    quarantine_rows,
)
from starmart.operators.reshape import union_with_label
from starmart.plans.quality.suites import QUARANTINE_CHECKS, SUBTOTAL_TOLERANCE
from starmart.plans.warehouse.build import build_checked_marts
from starmart.plans.warehouse.staging import SALES_MODELS
from starmart.runtime.scratch import materialize
from starmart.runtime.threads import for_each_table
from starmart.sources.schemas import LINE_KEY, SALES_TABLE_KEYS
from starmart.sources.tables import Source, read_table
from starmart.storage.warehouse import Warehouse

_ORDERS = "raw_order_header"
_LINES = "raw_order_detail"
# Stages are in dependency order: tables inherit violations only from earlier stages.
_VALIDATION_STAGES = (
    ("raw_customer", "raw_person", "raw_category", "raw_territory"),
    ("raw_subcategory", "raw_sales_person"),
    ("raw_product",),
    (_ORDERS, _LINES),
)


def quarantine_and_publish(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid rows and their dependants, publish the rest and list quarantined rows.

    Each source table is split into the `clean` and `quarantine` layers, with row counts written to
    `audit.quarantine_counts`. Staging then reads the clean tables, and the mart build is gated on
    its checks. Every run overwrites all outputs, so a fixed row leaves quarantine on the next run.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    clean = warehouse.layer("clean")
    quarantine = warehouse.layer("quarantine")
    tables = {name: read_table(spark, source, name) for name in SALES_TABLE_KEYS}
    violations = _propagate_violations(spark, tables)

    def split_and_write(name: str) -> DataFrame:
        valid_df, invalid_df = quarantine_rows(
            tables[name], SALES_TABLE_KEYS[name], violations[name]
        )
        valid_df = clean.table(name).replace(valid_df)
        invalid_df = quarantine.table(name).replace(invalid_df)
        return union_with_label(
            {True: valid_df.select(), False: invalid_df.select()}, "kept"
        )

    count_exprs = {
        "source_rows": F.count("*"),
        "kept_rows": F.count_if("kept"),
        "quarantined_rows": F.count_if(~F.col("kept")),
    }
    counts = summarise_tables(
        for_each_table(spark, tables, split_and_write), lambda _: count_exprs
    )
    warehouse.audit.table("quarantine_counts").replace(counts)

    for name, model in SALES_MODELS.items():
        model.publish(warehouse, name, over=clean)
    warehouse.audit.table("published_marts").replace(build_checked_marts(warehouse))

    def get_quarantined_records(name: str) -> DataFrame:
        key_aliases = zip(
            SALES_TABLE_KEYS[name], ("record_id", "line_id"), strict=False
        )
        return quarantine[name].select(
            *(F.col(key).alias(alias) for key, alias in key_aliases), "cause"
        )

    quarantined_df = union_with_label(
        {name: get_quarantined_records(name) for name in tables}, "table_name"
    )
    return quarantined_df.select("table_name", "record_id", "line_id", "cause")


def _propagate_violations(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return violations per table. An order and its lines fail together, so totals reconcile."""
    violations = {}

    def validate_table(name: str) -> DataFrame:
        return find_violations(
            tables[name],
            SALES_TABLE_KEYS[name],
            QUARANTINE_CHECKS[name],
            tables,
            violations,
        )

    for table_names in _VALIDATION_STAGES:
        violations |= for_each_table(spark, table_names, validate_table)

    orders = tables[_ORDERS]
    lines = tables[_LINES]
    order_key = ["sales_order_id"]
    totals = reconcile(orders, lines, "sales_order_id", "sub_total", "line_total")
    mismatched_totals = totals.where(f"diff > {SUBTOTAL_TOLERANCE}")
    orders_with_invalid_lines = orders.join(
        violations[_LINES].select(order_key).distinct(), order_key, "semi"
    )
    violations[_ORDERS] = materialize(
        violations[_ORDERS]
        .unionByName(
            flag_violations(
                mismatched_totals, order_key, "sub_total reconciliation", OWN
            )
        )
        .unionByName(
            flag_violations(
                orders_with_invalid_lines, order_key, f"{_LINES} quarantined", INHERITED
            )
        )
    )
    lines_of_invalid_orders = lookup(
        lines, violations[_ORDERS].select(order_key), order_key, "semi"
    )
    inherited_violations = flag_violations(
        lines_of_invalid_orders, LINE_KEY, f"{_ORDERS} quarantined", INHERITED
    )
    violations[_LINES] = violations[_LINES].unionByName(
        materialize(inherited_violations)
    )
    return violations
