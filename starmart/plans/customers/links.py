"""Relationships between customers, orders, territories and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.hierarchy import walk_hierarchy
from starmart.operators.joins import full_outer_lookup
from starmart.operators.reshape import union_with_label
from starmart.sources.tables import Source, read_table


def customer_order_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join customers and orders, labelling each row with its match type."""
    orders = read_table(spark, source, "raw_order_header")
    customers = read_table(spark, source, "raw_customer")
    joined = full_outer_lookup(
        orders.select("customer_id", "sales_order_id", "total_due"),
        customers.select(
            "customer_id", "account_number", F.lit(True).alias("is_known")
        ),
        "customer_id",
    )
    match_type = (
        F.when(F.col("sales_order_id").isNull(), "customer_only")
        .when(F.col("is_known"), "both")
        .otherwise("order_only")
    )
    return joined.select(
        "customer_id",
        "sales_order_id",
        match_type.alias("match_type"),
        "account_number",
        "total_due",
    )


def customer_territory_union(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences and distinct source tables of each customer-territory pair."""
    key_cols = ["customer_id", "territory_id"]
    tables = ("raw_customer", "raw_order_header", "customer_extracts")
    # Count source tables with a bitmask to avoid the extra shuffle of a distinct count.
    dfs_by_bit = {
        1 << bit: read_table(spark, source, name).select(key_cols)
        for bit, name in enumerate(tables)
    }
    return (
        union_with_label(dfs_by_bit, "table_bit")
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("occurrences"),
            F.bit_count(F.bit_or("table_bit")).alias("source_count"),
        )
    )


def person_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's level and root ancestor in the reporting hierarchy.

    Requires the source person table, since the raw layer omits `parent_id`.
    """
    person_id = F.col("business_entity_id").alias("person_id")
    people = read_table(spark, source, "raw_person").select(person_id, "parent_id")
    return walk_hierarchy(people, "person_id", "parent_id")
