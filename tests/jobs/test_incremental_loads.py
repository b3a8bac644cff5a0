"""Incremental loads and reruns must produce the same result as a single full load."""

from datetime import datetime
from uuid import UUID

from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.plans.warehouse import incremental
from starmart.plans.warehouse.customer_history import customer_territory_history
from starmart.plans.warehouse.maintenance import (
    constrained_line_append,
    order_line_maintenance,
)
from starmart.sources.schemas import LINE_KEY, TABLE_SCHEMAS
from starmart.sources.tables import read_table
from starmart.specs import load_spec_sql
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.plans import count_shuffles, written_plans


def filter_source_table(spark, source, table_name, condition):
    tables = {table: read_table(spark, source, table) for table in TABLE_SCHEMAS}
    return {**tables, table_name: tables[table_name].where(condition)}


def test_incremental_fact_applies_updates_without_rewriting_base(
    spark, warehouse, messy_source
):
    initial_source = filter_source_table(
        spark, messy_source, "order_detail_updates", "extract_no = 1"
    )
    incremental.fact_sales_incremental(spark, initial_source, warehouse)
    for _ in range(2):
        fact_df = incremental.fact_sales_incremental(spark, messy_source, warehouse)
        assert_matches_sql(
            fact_df, load_spec_sql("fact_sales_incremental"), messy_source
        )
        assert len(warehouse.marts.table(incremental.TABLE).batches()) == 4


def test_incremental_fact_avoids_shuffling_hashed_keys_and_scans_headers_twice(
    spark, messy_source
):
    with written_plans(spark) as plans:
        incremental.fact_sales_incremental(spark, messy_source)
    assert count_shuffles("line_total", plans[:1]) == 1
    assert count_shuffles("customer_key", plans) == 0
    assert sum("raw_order_header" in plan for plan in plans) == 2


def test_customer_history_is_independent_of_extract_batching(
    spark, warehouse, messy_source
):
    for cutoff_year in (2000, 2012, 2014, 2015, 2015):
        before_cutoff = F.col("extracted_at") < timestamp_ntz_literal(
            datetime(cutoff_year, 1, 1)
        )
        source = filter_source_table(
            spark, messy_source, "customer_extracts", before_cutoff
        )
        history_df = customer_territory_history(spark, source, warehouse)
    assert_matches_sql(
        history_df, load_spec_sql("customer_territory_history"), messy_source
    )


def test_append_inserts_only_accepted_lines_and_is_idempotent(
    spark, warehouse, messy_source
):
    outcomes_df = constrained_line_append(spark, messy_source, warehouse)
    deterministic_df = outcomes_df.drop("loaded_at", "row_uuid")
    assert_matches_sql(
        deterministic_df, load_spec_sql("line_append_outcomes"), messy_source
    )
    key_and_audit_cols = [*LINE_KEY, "loaded_at", "row_uuid"]
    inserted_rows = (
        outcomes_df.where("outcome = 'inserted'").select(key_and_audit_cols).collect()
    )
    assert len({row.loaded_at for row in inserted_rows}) == 1
    assert len({UUID(row.row_uuid) for row in inserted_rows}) == len(inserted_rows)
    assert outcomes_df.dropna(how="all", subset=key_and_audit_cols[2:]).count() == len(
        inserted_rows
    )

    rerun_df = constrained_line_append(spark, messy_source, warehouse)
    assert rerun_df.where("outcome = 'inserted'").isEmpty()
    stored_df = warehouse.marts["order_lines_constrained"]
    assert_same_rows(stored_df.select(key_and_audit_cols).dropna(), inserted_rows)
    existing_df = stored_df.where("row_uuid IS NULL").drop("loaded_at", "row_uuid")
    assert_same_rows(existing_df, read_table(spark, messy_source, "raw_order_detail"))


def test_maintenance_rebuilds_from_source_on_each_run(spark, warehouse, messy_source):
    for _ in range(2):
        lines_df = order_line_maintenance(spark, messy_source, warehouse)
    assert_matches_sql(lines_df, load_spec_sql("order_line_maintenance"), messy_source)
