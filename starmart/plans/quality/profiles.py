"""Profile the source tables for size, completeness and freshness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal, to_epoch_seconds
from starmart.operators.profiling import (
    profile_columns,
    profile_padding,
    size_measures,
    summarise_tables,
)
from starmart.operators.reshape import union_with_label
from starmart.sources.schemas import SALES_TABLE_KEYS
from starmart.sources.tables import Source, read_table

# Default reference time for freshness checks.
REPORTING_TIME = datetime(2015, 1, 1, 12)

_SECONDS_PER_HOUR = 3600


def source_freshness(
    spark: SparkSession,
    source: Source,
    now: datetime = REPORTING_TIME,
    warn_after_hours: int = 24,
    error_after_hours: int = 72,
) -> DataFrame:
    """Check the age of each sales table's latest `modified_date`; a null gets status "error"."""
    last_modified_df = summarise_tables(
        _read_sales_tables(spark, source),
        lambda _: {"newest_modified": F.max("modified_date")},
    )
    age_seconds = to_epoch_seconds(timestamp_ntz_literal(now)) - to_epoch_seconds(
        "newest_modified"
    )
    status = (
        F.when(age_seconds <= warn_after_hours * _SECONDS_PER_HOUR, "pass")
        .when(age_seconds <= error_after_hours * _SECONDS_PER_HOUR, "warn")
        .otherwise("error")
    )
    age_hours = age_seconds.cast("double") / _SECONDS_PER_HOUR
    return last_modified_df.withColumns({"age_hours": age_hours, "status": status})


def source_table_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, columns and null values in each sales table."""
    return summarise_tables(_read_sales_tables(spark, source), size_measures)


def order_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every order header column: nulls, distinct values, duplicates and min/max."""
    return profile_columns(read_table(spark, source, "raw_order_header"))


def text_padding_audit(
    spark: SparkSession,
    source: Source,
    tables: Sequence[str] = ("raw_person", "raw_product", "raw_order_header"),
) -> DataFrame:
    """Count the padded values in each string column, and how many values trimming would merge."""
    profiles = {
        name: profile_padding(read_table(spark, source, name)) for name in tables
    }
    return union_with_label(profiles, "table_name")


def _read_sales_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    return {name: read_table(spark, source, name) for name in SALES_TABLE_KEYS}
