"""Ingest the nine sales system tables into the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.profiling import size_measures, summarise_tables
from starmart.runtime.threads import for_each_table
from starmart.sources.schemas import SALES_TABLE_KEYS, raw_schema
from starmart.sources.tables import Source, read_with_inferred_schema, table_path
from starmart.storage.warehouse import Warehouse


class PrimaryKeyError(ValueError):
    """Raised when a source table has a null or duplicate primary key."""


def raw_full_reload(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload all nine raw tables from the source and return summary metrics for each.

    A table with a primary key violation keeps its previous version and fails the job after the
    other tables have loaded.
    """
    raw = (warehouse or Warehouse.temporary(spark)).raw

    def reload_table(name: str) -> DataFrame:
        columns = [
            F.col(column.name).cast(column.dataType) for column in raw_schema(name)
        ]
        table = raw.table(name)
        # Validate the key on the written files so that the source is read only once.
        draft = table.write_draft(
            read_with_inferred_schema(spark, source, name).select(*columns)
        )
        draft_df = table.read_draft(draft)
        _validate_primary_key(draft_df, name)
        table.publish(draft)
        return draft_df

    def build_measures(df: DataFrame) -> dict[str, Column]:
        return {**size_measures(df), "newest_modified": F.max("modified_date")}

    return summarise_tables(
        for_each_table(spark, SALES_TABLE_KEYS, reload_table), build_measures
    )


def attach_raw_tables(warehouse: Warehouse, source: Source) -> None:
    """Register the source's sales tables in the raw layer. Parquet files are read in place."""
    spark, raw = warehouse.spark, warehouse.raw
    if isinstance(source, str):
        for name in SALES_TABLE_KEYS:
            raw.table(name).attach(table_path(source, name), raw_schema(name))
    elif source is not raw:
        raw_full_reload(spark, source, warehouse)


def _validate_primary_key(df: DataFrame, name: str) -> None:
    key_columns = SALES_TABLE_KEYS[name]
    is_invalid = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_columns)]
    )
    if examples := df.groupBy(*key_columns).count().where(is_invalid).take(3):
        raise PrimaryKeyError(f"{name} has null or repeated keys, such as {examples}")
