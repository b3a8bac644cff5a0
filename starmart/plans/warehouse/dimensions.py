"""Build the dimensions of the sales star schema from staging models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import weekday_number
from starmart.functions.keys import surrogate_key
from starmart.operators.joins import lookup

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2031, 1, 1)


def build_date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per `date_actual` from `start` (inclusive) to `end` (exclusive)."""
    offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_actual")
    )


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from `start` (inclusive) to `end` (exclusive)."""
    return with_date_attributes(build_date_spine(spark, start, end))


def with_date_attributes(dates: DataFrame) -> DataFrame:
    """Return each `date_actual` with its surrogate key, date parts and calendar flags."""
    day = F.col("date_actual")
    return dates.select(
        surrogate_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        weekday_number(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).alias("iso_week"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        (day == F.trunc(day, "quarter")).alias("is_quarter_start"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def customer_dimension(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Build the customer dimension. Name columns are null for stores and unmatched persons."""
    names = person.select(
        "person_id", "full_name", "first_name", "last_name", "email_promotion"
    )
    return lookup(customer, names, "person_id").select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_type",
        F.col("full_name").alias("customer_name"),
        "first_name",
        "last_name",
        "email_promotion",
        "territory_id",
        "store_id",
    )


def product_dimension(
    product: DataFrame, subcategory: DataFrame, category: DataFrame
) -> DataFrame:
    """Build the product dimension, denormalizing subcategory and category where present."""
    denormalized = product.join(subcategory, "product_subcategory_id", "left").join(
        category, "product_category_id", "left"
    )
    return denormalized.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "product_number",
        "color",
        "size",
        "weight",
        "product_line",
        "product_class",
        "product_style",
        "standard_cost",
        "list_price",
        "product_subcategory_id",
        "subcategory_name",
        "product_category_id",
        "category_name",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
        "is_active",
    )


def sales_person_dimension(sales_person: DataFrame, person: DataFrame) -> DataFrame:
    """Build the sales rep dimension with name, quota, commission and sales totals."""
    # An outer join cannot broadcast its preserved side, so semi-join persons to the few reps first.
    names = person.select(
        F.col("person_id").alias("sales_person_id"),
        F.col("full_name").alias("sales_person_name"),
    ).join(sales_person, "sales_person_id", "semi")
    return sales_person.join(names, "sales_person_id", "left").select(
        surrogate_key("sales_person_id").alias("sales_person_key"),
        "sales_person_id",
        "sales_person_name",
        "territory_id",
        "sales_quota",
        "commission_pct",
        "sales_ytd",
        "sales_last_year",
    )


def territory_dimension(territory: DataFrame) -> DataFrame:
    """Build the sales territory dimension with country and region."""
    return territory.select(
        surrogate_key("territory_id").alias("territory_key"),
        "territory_id",
        "territory_name",
        "country_region_code",
        "region_group",
    )
