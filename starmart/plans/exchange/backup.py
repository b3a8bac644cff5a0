"""Back up tables, restore them to another location and verify that they match the originals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.profiling import compare_tables
from starmart.runtime.threads import for_each_table
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.frames import create_dataframe
from starmart.sources.schemas import SALES_TABLE_KEYS
from starmart.sources.tables import (
    LazyTables,
    Source,
    read_with_inferred_schema,
    table_path,
)
from starmart.storage.versions import Version, Versions
from starmart.storage.warehouse import Layer, Warehouse

BACKED_UP_TABLES = (*SALES_TABLE_KEYS, "order_detail_updates", "customer_extracts")

_MANIFEST = "_tables.json"


def back_up(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables to a new subfolder, then publish a version to mark the backup complete."""
    backups = Versions(spark, folder)
    version_folder = backups.new_folder()

    def save_table(name: str) -> None:
        write_parquet(tables[name], table_path(backups.path_of(version_folder), name))

    for_each_table(spark, tables, save_table)
    schemas = {name: table.schema.jsonValue() for name, table in tables.items()}
    backups.publish(Version([version_folder], StructType(), notes=schemas))


def restore(folder: str, target: Layer) -> dict[str, DataFrame]:
    """Restore the latest complete backup into the target layer and return the restored tables."""
    backups = Versions(target.spark, folder)
    backup = backups.require_current()
    schemas = backup.notes
    backup_path = backups.path_of(backup.folders[0])

    def restore_table(name: str) -> DataFrame:
        schema = StructType.fromJson(schemas[name])
        backup_df = read_parquet(target.spark, table_path(backup_path, name), schema)
        return target.table(name).replace(backup_df)

    return for_each_table(target.spark, schemas, restore_table)


def database_backup_restore(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    backup_folder: str | None = None,
) -> DataFrame:
    """Back up the sales tables and feeds, restore them to the `restored` layer and verify them."""
    warehouse = warehouse or Warehouse.temporary(spark)
    backup_folder = backup_folder or f"{warehouse.path}/_backups"
    originals = LazyTables(
        BACKED_UP_TABLES, lambda name: read_with_inferred_schema(spark, source, name)
    )
    back_up(spark, originals, backup_folder)
    restored = restore(backup_folder, warehouse.layer("restored"))

    def verify_table(name: str) -> tuple:
        row_count, differing_rows = compare_tables(originals[name], restored[name])
        return name, row_count, ",".join(restored[name].columns), differing_rows

    results = list(for_each_table(spark, restored, verify_table).values())
    schema = "table_name string, row_count bigint, column_names string, differing_rows bigint"
    return create_dataframe(spark, results, schema)
