"""Tests for data exchange jobs: archive extracts, JSON exports, backups and JSON feeds."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from starmart.plans.exchange.archive import archive_orders, extract_recent_orders
from starmart.plans.exchange.backup import back_up, restore
from starmart.plans.exchange.json_feed import convert_json_feed
from starmart.plans.exchange.order_exports import json_order_documents
from starmart.sources.files import write_csv
from starmart.sources.tables import read_table
from starmart.storage.exports import read_export
from tests.comparing import assert_same_rows


def test_extract_preserves_recent_orders(spark, warehouse, tmp_path, messy_source):
    orders = read_table(spark, messy_source, "raw_order_header")
    archive_uri = (tmp_path / "archive").as_uri()
    archive_orders(orders, archive_uri)
    summary = extract_recent_orders(warehouse, archive_uri, since=date(2014, 1, 1))
    recent_df = orders.where("year(order_date) >= 2014")
    assert_same_rows(warehouse.raw["recent_orders"], recent_df)
    assert_same_rows(
        summary.select("status", "order_count"), recent_df.groupBy("status").count()
    )


def test_large_order_is_split_across_documents(spark, messy_source):
    unsplit_orders = json_order_documents(spark, messy_source).collect()
    reassembled = {order.sales_order_id: [] for order in unsplit_orders}
    for doc in (
        json_order_documents(spark, messy_source, max_lines=7).orderBy("part").collect()
    ):
        assert (
            len(reassembled[doc.sales_order_id]) == 7 * doc.part
            and len(doc.order_lines) <= 7
        )
        reassembled[doc.sales_order_id] += doc.order_lines
    assert reassembled == {
        order.sales_order_id: order.order_lines for order in unsplit_orders
    }


def test_failed_backup_is_restorable_only_after_rerun(
    spark, warehouse, tmp_path, messy_source
):
    tables = {"extracts": read_table(spark, messy_source, "customer_extracts")}
    backup_dir = str(tmp_path)
    failing_df = spark.range(1).where("assert_true(id > 0) IS NULL")
    with pytest.raises(PySparkException):
        back_up(spark, {**tables, "bad": failing_df}, backup_dir)
    with pytest.raises(FileNotFoundError):
        restore(backup_dir, warehouse.raw)
    back_up(spark, tables, backup_dir)
    restore(backup_dir, warehouse.raw)
    assert_same_rows(warehouse.raw["extracts"], tables["extracts"])


@pytest.mark.parametrize("separator", [";", "\t"])
def test_json_feed_is_typed_flattened_and_exported(spark, tmp_path, separator):
    records = [
        {"id": 1, "code": "007", "size": {"net": 2}},
        {
            "id": 2,
            "code": "2012-01-01",
            "size": {"net": 2.5},
            "note": ' a;\t"b"\n',
            "tags": [1],
        },
        {"id": 3, "code": ""},
    ]
    (tmp_path / "feed.json").write_text("\n".join(map(json.dumps, records)))
    out_dir = f"{tmp_path}/out"
    df = convert_json_feed(
        spark, f"{tmp_path}/*.json", out_dir, separator, "id bigint, due date"
    )
    expected = [
        ("007", 1, None, 2.0, None, None),
        ("2012-01-01", 2, ' a;\t"b"\n', 2.5, "[1]", None),
        ("", 3, None, None, None, None),
    ]
    assert_same_rows(df, expected)
    assert_same_rows(read_export(spark, f"{out_dir}/fields"), df.dtypes[:-1])
    [csv_file] = tmp_path.glob("out/rows/current/*.csv")
    assert csv_file.read_text().startswith(separator.join(df.columns))
