"""Clean and reshape order fields. None of these jobs requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from starmart.functions.casts import parse_numeral, parse_strict
from starmart.operators.reshape import matching_columns, unpivot
from starmart.sources.tables import Source, read_table


def order_charges_unpivot(
    spark: SparkSession, source: Source, pattern: str = "total|amt|freight"
) -> DataFrame:
    """Unpivot the monetary columns whose names match `pattern` to one row per order and charge."""
    orders = read_table(spark, source, "raw_order_header")
    charge_cols = matching_columns(orders, pattern)
    return unpivot(orders, ["sales_order_id"], charge_cols, "charge", "amount")


def order_text_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Normalise each order's free-text fields and derive lengths, substrings and labels."""
    comment = F.col("comment")
    po_number = F.col("purchase_order_number")
    label_parts = ["sales_order_number", F.lit("/"), po_number]
    return read_table(spark, source, "raw_order_header").select(
        "sales_order_id",
        F.lower(F.trim(comment)).alias("comment_clean"),
        F.length(comment).alias("comment_length"),
        F.substring(comment, 1, 20).alias("comment_start"),
        comment.rlike("ref-[0-9]{4}").alias("has_reference"),
        F.replace(F.upper(po_number), F.lit("_"), F.lit("-")).alias("po_code"),
        F.split_part("account_number", F.lit("-"), F.lit(2)).alias("account_group"),
        F.concat_ws("", *label_parts).alias("order_label"),
        F.concat(*label_parts).alias("strict_label"),
    )


def purchase_order_casts(spark: SparkSession, source: Source) -> DataFrame:
    """Parse free-text purchase order numbers as integers, decimals and dates where valid."""
    po_number = F.trim("purchase_order_number")
    return (
        read_table(spark, source, "raw_order_header")
        .where(F.col("purchase_order_number").isNotNull())
        .select(
            "sales_order_id",
            "purchase_order_number",
            parse_numeral(po_number, IntegerType()).alias("as_integer"),
            parse_numeral(po_number, DecimalType(10, 2)).alias("as_decimal"),
            parse_strict(po_number, DateType()).alias("as_date"),
        )
    )
