"""Ingestion, mart and data quality jobs for the lending library."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import (
    CheckRun,
    primary_key_checks,
    not_null,
    relationship,
)
from starmart.plans.lending.models import (
    LENDING_MODELS,
    book_popularity,
    member_activity,
)
from starmart.runtime.scratch import materialize
from starmart.runtime.threads import for_each_table
from starmart.sources.csv_text import (
    parse_folder,
    read_records,
    rejected_lines,
    valid_records,
)
from starmart.sources.tables import LazyTables, Source
from starmart.storage.warehouse import Warehouse

CHECKS = {
    "books": primary_key_checks("book_id"),
    "members": primary_key_checks("member_id"),
    "loans": [
        *primary_key_checks("loan_id"),
        not_null("book_id"),
        relationship("book_id", "books"),
        not_null("member_id"),
        relationship("member_id", "members"),
    ],
    "book_popularity": primary_key_checks("book_id"),
    "member_activity": primary_key_checks("member_id"),
}


def library_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the three raw tables, publish their staging views and return the staged loans.

    Invalid lines are quarantined in `audit.library_rejected_lines`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    raw = warehouse.raw

    def load_folder(folder: str) -> DataFrame:
        parsed = materialize(parse_folder(spark, source, folder))
        raw.table(LENDING_MODELS[folder].raw_table).replace(valid_records(parsed))
        return rejected_lines(parsed)

    rejected = reduce(
        DataFrame.unionByName,
        for_each_table(spark, LENDING_MODELS, load_folder).values(),
    )
    warehouse.audit.table("library_rejected_lines").replace(rejected)
    for name, model in LENDING_MODELS.items():
        model.publish(warehouse, name)
    return warehouse.staging["loans"]


def library_book_popularity(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the mart of loans, borrowers and days borrowed per book."""
    staging = _build_staging_tables(spark, source)
    table = (warehouse or Warehouse.temporary(spark)).marts.table("book_popularity")
    return table.replace(book_popularity(staging["books"], staging["loans"]))


def library_member_activity(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and write the mart of loans, open loans and average loan duration per member."""
    staging = _build_staging_tables(spark, source)
    table = (warehouse or Warehouse.temporary(spark)).marts.table("member_activity")
    return table.replace(member_activity(staging["members"], staging["loans"]))


def library_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check primary keys on the staging models and marts, and referential integrity on loans."""
    lazy_staging = _build_staging_tables(spark, source)
    # Each model has several downstream consumers, so materialize it to parse its files only once.
    staging = for_each_table(
        spark, lazy_staging, lambda name: materialize(lazy_staging[name])
    )
    marts = {
        "book_popularity": book_popularity(staging["books"], staging["loans"]),
        "member_activity": member_activity(staging["members"], staging["loans"]),
    }
    return CheckRun({**staging, **marts}, CHECKS).report()


def _build_staging_tables(
    spark: SparkSession, source: Source
) -> Mapping[str, DataFrame]:
    return LazyTables(
        LENDING_MODELS,
        lambda name: LENDING_MODELS[name].apply(read_records(spark, source, name)),
    )
