"""Dashboard queries on the sales star schema. Amounts are net line totals, excluding tax and freight.

Queries read the stored marts when a warehouse is provided, and the source tables otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import format_year_month
from starmart.operators.ranking import order_by_measure_desc
from starmart.operators.reshape import pivot, union_with_label
from starmart.plans.dashboards.stars import (
    FIRST_DAY,
    LAST_DAY,
    build_live_star,
    get_sales_star,
)
from starmart.plans.quality.suites import REGIONS
from starmart.sources.schemas import LINE_KEY
from starmart.sources.tables import Source
from starmart.storage.warehouse import Warehouse

_REGION_AND_CATEGORY = {"territory": ["region_group"], "product": ["category_name"]}


def sales_dashboard(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    top_n: int = 10,
) -> DataFrame:
    """Build four cards for a date range: monthly sales, top products, region by category and reps.

    The fact table is scanned once to build the summaries for all cards.
    """
    star = get_sales_star(spark, source, warehouse)
    daily, by_product, by_rep = star.where(
        "date", F.col("date_actual").between(first_day, last_day)
    ).summaries(["date"], ["territory", "product"], ["sales_person", "customer"])

    products = by_product.totals({"product": [F.col("product_name").alias("label")]})
    reps = by_rep.totals(
        {"sales_person": [F.col("sales_person_name").alias("label")]},
        count_distinct={"customer_count": "customer"},
    )
    cards = {
        "month": daily.totals(
            {"date": [format_year_month("date_actual").alias("label")]}
        ),
        "top_products": products.orderBy(
            order_by_measure_desc("net_amount", "label")
        ).limit(top_n),
        "region_category": by_product.totals(_REGION_AND_CATEGORY).withColumnsRenamed(
            {"region_group": "label", "category_name": "sublabel"}
        ),
        "leaderboard": reps.where(F.col("label") != ""),
    }
    columns = [
        "card",
        "label",
        "sublabel",
        "net_amount",
        "line_count",
        "customer_count",
    ]
    return union_with_label(cards, "card").select(columns)


def sales_by_region_category(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sum net sales by region and product category, grouping unmatched keys under null."""
    return get_sales_star(spark, source, warehouse).totals(_REGION_AND_CATEGORY)


def revenue_by_customer_type(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sum net sales by customer type, grouping unknown customers under null."""
    star = get_sales_star(spark, source, warehouse, by_product=False)
    return star.totals({"customer": ["customer_type"]})


def sales_by_quarter_region(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Pivot net sales to one row per calendar quarter (across years) and one column per region."""
    star = get_sales_star(spark, source, warehouse, by_product=False)
    totals = star.totals({"date": ["quarter"], "territory": ["region_group"]})
    columns = {region.lower().replace(" ", "_"): region for region in REGIONS}
    region = F.when(
        F.col("region_group").isin(*REGIONS), F.col("region_group")
    ).otherwise("")
    return pivot(
        totals,
        ["quarter"],
        region,
        {**columns, "other_regions": ""},
        F.sum("net_amount"),
    )


def top_product_drill_through(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order lines for the best-selling product, with customer and territory."""
    star = build_live_star(spark, source)
    name_col = F.col("product_name")
    is_best_seller = _is_top_label(star.totals({"product": [name_col]}), "product_name")
    lines = star.where("product", is_best_seller).details(
        [*LINE_KEY, "date_actual", "customer_id", "order_qty", "net_amount"],
        {
            "customer": ["customer_name"],
            "product": [name_col],
            "territory": ["territory_name"],
        },
    )
    return lines.select(
        *LINE_KEY,
        "product_name",
        F.col("date_actual").alias("order_date"),
        "customer_id",
        "customer_name",
        "territory_name",
        "order_qty",
        "net_amount",
    )


def top_rep_drill_through(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the top-ranked sales rep's orders within the dashboard's date range."""
    in_range = F.col("date_actual").between(first_day, last_day)
    star = build_live_star(spark, source, by_product=False).where("date", in_range)
    name_col = F.col("sales_person_name")
    named_reps = star.totals({"sales_person": [name_col]}).where(name_col != "")
    orders = star.where(
        "sales_person", _is_top_label(named_reps, "sales_person_name")
    ).details(
        ["sales_order_id", "date_actual", *star.measures],
        {
            "customer": ["customer_name"],
            "sales_person": [name_col],
            "territory": ["territory_name"],
        },
    )
    return orders.withColumnRenamed("date_actual", "order_date")


def _is_top_label(totals: DataFrame, label_col: str) -> Column:
    """Build a predicate for the label with the highest net amount, breaking ties by lowest label."""
    top_rows = (
        totals.dropna().orderBy(order_by_measure_desc("net_amount", label_col)).take(1)
    )
    return F.col(label_col).isin([row[label_col] for row in top_rows])
