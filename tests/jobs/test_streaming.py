"""Streaming output must not depend on arrival order, batch boundaries or restarts."""

import random
import re

import pytest
from pyspark.errors import StreamingQueryException

from starmart.jobs import all_jobs
from starmart.specs import load_spec_sql
from starmart.storage.tables import StoredTable
from starmart.streaming import customer_history, monthly_revenue
from tests.comparing import assert_matches_sql
from tests.plans import physical_plan
from tests.tables import make_messy_tables, write_table

INPUT_TABLES = {
    "stream_order_line_upsert": "order_detail_updates",
    "stream_customer_history": "customer_extracts",
    "stream_monthly_revenue": "raw_order_detail",
}


@pytest.mark.parametrize("name", INPUT_TABLES)
def test_handles_out_of_order_rows_and_crash_before_commit(
    spark, warehouse, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    input_table = INPUT_TABLES[name]
    source = str(tmp_path)
    tables = make_messy_tables(seed=2)
    input_rows = tables.pop(input_table)
    random.Random(4).shuffle(input_rows)
    for table, rows in tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)

    def write_input_file(part):
        write_table(
            tmp_path / f"{input_table}.parquet" / f"{part}.parquet",
            input_table,
            input_rows[part::3],
        )

    original_publish = StoredTable.publish

    def publish_and_crash(table, draft):
        original_publish(table, draft)
        raise RuntimeError("stopped before the batch was marked as done")

    write_input_file(0)
    job(spark, source, warehouse)
    write_input_file(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "publish", publish_and_crash)
        job(spark, source, warehouse)
    write_input_file(2)
    for _ in range(2):
        assert_matches_sql(job(spark, source, warehouse), load_spec_sql(name), source)
    for stored_df in warehouse.raw.values():
        assert stored_df.count() == stored_df.distinct().count()


@pytest.mark.parametrize(
    ("name", "table", "reset"),
    [
        ("stream_monthly_revenue", monthly_revenue.TABLE, StoredTable.drop),
        ("stream_customer_history", customer_history.TABLE, StoredTable.truncate),
    ],
)
def test_dropped_or_truncated_table_is_fully_rebuilt(
    spark, warehouse, messy_source, name, table, reset
):
    all_jobs()[name](spark, messy_source, warehouse)
    reset(warehouse.marts.table(table))
    rebuilt_df = all_jobs()[name](spark, messy_source, warehouse)
    assert_matches_sql(rebuilt_df, load_spec_sql(name), messy_source)


def test_small_batch_prunes_buckets_by_customer(spark, warehouse, as_if_large):
    table = warehouse.raw.table("sightings")
    customers_df = spark.range(100).toDF("customer_id")
    for updates_df in (customers_df, customers_df.limit(9)):
        table.upsert(updates_df, ["customer_id"])
    batch_df = customers_df.where("customer_id = 70")
    matched_df = customer_history.filter_to_batch_customers(table.read(), batch_df)
    assert matched_df.collect() == [(70,)]
    assert re.findall(r"SelectedBucketsCount: (\d+)", physical_plan(matched_df)) == [
        "1"
    ]


def test_stream_raises_on_missing_table_or_non_folder_source(
    spark, warehouse, tmp_path
):
    job = all_jobs()["stream_customer_history"]
    with pytest.raises(FileNotFoundError, match="customer_extracts"):
        job(spark, str(tmp_path))
    with pytest.raises(TypeError, match="source folder"):
        job(spark, warehouse.raw)
