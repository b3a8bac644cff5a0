"""Product catalogue pricing reports and the lookups shared by other reports.

Unlike the star schema, these lookups use inner joins and drop rows with no catalogue match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.functions.numbers import bucketize, rounded_mean
from starmart.operators.joins import lookup
from starmart.operators.ranking import order_by_measure_desc, top_per_group
from starmart.sources.tables import Source, read_table

# Minimum list price of each class; cheaper products are "Budget".
LIST_PRICE_CLASSES = {"Premium": 1000, "Mid-range": 300}


def aggregate_product_sales(lines: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate `units` and `revenue` per product to reduce the rows joined to the catalogue."""
    return lines.groupBy("product_id", *group_cols).agg(
        F.sum("order_qty").alias("units"), F.sum("line_total").alias("revenue")
    )


def with_product_name(df: DataFrame, source: Source) -> DataFrame:
    """Add `product_name` and `product_subcategory_id` by `product_id`, dropping unmatched rows."""
    return _join_hierarchy_level(
        df, source, "product", "product_id", "product_subcategory_id"
    )


def with_category(df: DataFrame, source: Source) -> DataFrame:
    """Add product, subcategory and category names, dropping rows unmatched at any level."""
    return _join_category_hierarchy(with_product_name(df, source), source)


def categorise_products(products: DataFrame, source: Source) -> DataFrame:
    """Inner join raw products to their subcategory and category, keeping all three names."""
    return _join_category_hierarchy(
        products.withColumnRenamed("name", "product_name"), source
    )


def category_catalog(
    spark: SparkSession, source: Source, price_threshold: int = 500
) -> DataFrame:
    """Return each category's mean list price and total, expensive and affordable product counts."""
    products = categorise_products(read_table(spark, source, "raw_product"), source)
    is_expensive = F.col("list_price") >= price_threshold
    return products.groupBy("category_name").agg(
        F.count("*").alias("product_count"),
        rounded_mean("list_price").alias("avg_price"),
        F.count_if(is_expensive).alias("expensive_products"),
        F.count_if(~is_expensive).alias("affordable_products"),
    )


def dearest_products(
    spark: SparkSession, source: Source, per_category: int = 3
) -> DataFrame:
    """Return the most expensive products in each category, with their ranks and price class."""
    priced_products = read_table(spark, source, "raw_product").where(
        F.col("list_price") > 0
    )
    top_products = top_per_group(
        categorise_products(priced_products, source),
        ["category_name"],
        order_by_measure_desc("list_price", "product_id"),
        per_category,
        "row_num",
    )
    # The top N includes every higher-priced product, so its ranks match the full category's.
    price_window = Window.partitionBy("category_name").orderBy(F.desc("list_price"))
    return top_products.select(
        "product_id",
        "category_name",
        "product_name",
        "list_price",
        "row_num",
        F.rank().over(price_window).alias("price_rank"),
        F.dense_rank().over(price_window).alias("price_dense_rank"),
        bucketize("list_price", LIST_PRICE_CLASSES, "Budget").alias("price_category"),
    )


def _join_category_hierarchy(df: DataFrame, source: Source) -> DataFrame:
    df = _join_hierarchy_level(
        df, source, "subcategory", "product_subcategory_id", "product_category_id"
    )
    return _join_hierarchy_level(df, source, "category", "product_category_id")


def _join_hierarchy_level(
    df: DataFrame, source: Source, level: str, key: str, *parent_key: str
) -> DataFrame:
    """Join a single hierarchy level, so that the lookup table's size is known at planning time."""
    table = read_table(df.sparkSession, source, f"raw_{level}")
    lookup_df = table.select(key, F.col("name").alias(f"{level}_name"), *parent_key)
    return lookup(df, lookup_df, key, "inner")
