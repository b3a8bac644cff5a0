"""Tests that table writes are atomic and that SQL queries return the same rows as `read`."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.runtime.scratch import materialize, get_shared_root
from starmart.sources.frames import create_dataframe
from starmart.storage import catalog, tables
from starmart.storage.catalog import Layout
from starmart.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.plans import physical_plan


@pytest.fixture
def table(warehouse):
    return warehouse.marts.table("things")


@pytest.fixture
def rows(spark):
    return lambda *records: create_dataframe(spark, records, "k int, v int")


def assert_table_rows(table, expected):
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.name).select("k", "v"), expected)


def test_rewrite_transforms_existing_rows_and_preserves_metadata(table, rows):
    table.replace(rows((1, 1), (2, 2)), progress=7)
    table.rewrite(lambda df: df.withColumn("v", F.col("v") * 10))
    assert_table_rows(table, [(1, 10), (2, 20)])
    assert table.notes() == {"progress": 7}
    assert len(table.versions.unused_folders()) == 1


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, table, rows, change):
    table.replace(rows((1, 1)))
    k = F.col("id").cast("int")
    v = F.when(k < 7, k).otherwise(F.raise_error("stop"))
    with pytest.raises(PySparkException):
        getattr(table, change)(
            spark.range(0, 8, 1, 8).select(k.alias("k"), v.alias("v"))
        )
    table.append(rows((2, 2)))
    assert_table_rows(table, [(1, 1), (2, 2)])


def test_upsert_replaces_all_rows_with_matching_key(table, rows):
    table.upsert(rows((1, 1), (1, 2), (2, 9)), ["k"])
    table.upsert(rows((1, 3), (3, 3)), ["k"])
    table.upsert(rows((3, 1), (3, 2)), ["k"])
    with pytest.raises(PySparkException, match="null key"):
        table.upsert(rows((2, 0), (None, 3)), ["k"])
    assert_table_rows(table, [(1, 3), (2, 9), (3, 1), (3, 2)])


def test_merge_on_read_shuffles_only_upsert_batches(table, rows, as_if_large):
    for _ in range(2):
        table.upsert(rows((1, 1)), ["k"], newest=["v"])
    plan = physical_plan(table.read())
    assert plan.count("Bucketed: true") == 2 and "Bucketed: false" not in plan


def test_bucket_count_scales_with_input_size_not_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(catalog, "input_bytes", lambda _: 2**40)
    assert Layout(bucket_by=["id"]).sized_for(spark.range(1)).buckets == 8192


def test_bucket_count_scales_with_row_count_even_for_small_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("starmart.storage.catalog._BUCKET_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    table.upsert(spark.range(20 * cores), ["id"])
    assert table.versions.current().layout.buckets == 2 * cores
    table.upsert(spark.range(30 * cores), ["id"])
    table.compact()
    assert table.versions.current().layout.buckets == 3 * cores
    assert table.read().count() == 30 * cores


def test_input_of_unknown_size_is_measured_before_bucketing(spark, table):
    table.upsert(spark.createDataFrame([(1, 1)], "k int, v int"), ["k"])
    assert (
        table.versions.current().layout.buckets == spark.sparkContext.defaultParallelism
    )


def test_read_repairs_stale_catalog_entry(table, rows):
    table.replace(rows((1, 1)))
    table.versions.publish(table.write_draft(rows((2, 2))))
    assert_table_rows(table, [(2, 2)])


@pytest.mark.parametrize(("share", "folders"), [(0, 2), (1000, 3)])
def test_upsert_keeps_latest_row_across_compaction(
    table, rows, monkeypatch, share, folders
):
    monkeypatch.setattr(tables, "MAX_BATCHES", 3)
    monkeypatch.setattr(tables, "MAX_BATCH_SHARE", share)
    table.replace(rows((1, 5), (2, None), (9, 9)))
    for batch in ([(1, 4), (2, 1)], [(3, 7)], [(3, 6), (2, None)], [], [(3, 7)]):
        table.upsert(rows(*batch), ["k"], newest=["v"])
    assert len(table.batches()) == folders
    assert_table_rows(table, [(1, 5), (2, 1), (3, 7), (9, 9)])
    table.compact()
    assert len(table.batches()) == 1
    assert_table_rows(table, [(1, 5), (2, 1), (3, 7), (9, 9)])


def test_rejects_batch_with_different_merge_rule(table, rows):
    table.append(rows((1, 1)))
    table.append(rows((1, 1)))
    with pytest.raises(ValueError, match="another rule"):
        table.upsert(rows((1, 2)), ["k"])


def test_create_truncate_and_drop(warehouse, rows):
    table = warehouse.marts.create_table("things", "k int, v int")
    assert_table_rows(table, [])
    table.replace(rows((None, 2)), Layout(partition_by=["k"]))
    table.append(rows((1, 1)))
    assert_table_rows(
        warehouse.marts.create_table("things", "other string"), [(1, 1), (None, 2)]
    )
    table.truncate()
    assert_table_rows(table, [])
    table.drop()
    assert not table.exists()
    assert list(warehouse.marts) == []


def test_new_catalog_discovers_existing_tables(spark, tmp_path, rows):
    path = str(tmp_path / "a warehouse")
    table = Warehouse(spark, path, "first_").marts.table("things")
    table.replace(rows((1, 1), (2, 2)))
    table.upsert(rows((2, 3)), ["k"])
    Warehouse(spark, path, "second_").open_layers()
    assert_same_rows(spark.sql("SELECT * FROM second_marts.things"), [(1, 1), (2, 3)])
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "first_").layer("marts")


def test_managed_table_with_conflicting_name_is_not_dropped(table, rows):
    rows((1, 1)).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="would delete its files"):
        table.drop()


def test_materialize_writes_to_checkpoint_dir(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(get_shared_root(spark)) == root
    assert all(str(root) in path for path in materialize(spark.range(3)).inputFiles())
