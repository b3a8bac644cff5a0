"""Sales mart definitions, their staging dependencies, and jobs to rebuild individual marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse import dimensions, facts
from starmart.plans.warehouse.staging import build_staging_tables
from starmart.sources.tables import Source
from starmart.storage.catalog import DEFAULT_LAYOUT, Layout
from starmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A model function and its staging inputs. A model with no inputs takes the SparkSession."""

    model: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    layout: Layout = DEFAULT_LAYOUT

    def rows(self, spark: SparkSession, staging: Mapping[str, DataFrame]) -> DataFrame:
        """Build the mart's DataFrame without writing it."""
        input_dfs = [staging[name] for name in self.inputs]
        return self.model(*input_dfs) if input_dfs else self.model(spark)


_ORDER_INPUTS = ("order_detail", "order_header")
_MONTHLY_LAYOUT = Layout(partition_by=[facts.PARTITION_COLUMN])

DIMENSIONS = {
    "dim_date": Mart(dimensions.date_dimension),
    "dim_customer": Mart(dimensions.customer_dimension, ("customer", "person")),
    "dim_product": Mart(
        dimensions.product_dimension, ("product", "subcategory", "category")
    ),
    "dim_sales_person": Mart(
        dimensions.sales_person_dimension, ("sales_person", "person")
    ),
    "dim_sales_territory": Mart(dimensions.territory_dimension, ("territory",)),
}
STAR_MARTS = {
    "fact_sales": Mart(facts.sales_fact, _ORDER_INPUTS, _MONTHLY_LAYOUT),
    **DIMENSIONS,
}
MARTS = {
    **STAR_MARTS,
    "fact_orders": Mart(facts.order_fact, _ORDER_INPUTS, _MONTHLY_LAYOUT),
}

# Join key between the sales fact table and each dimension.
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_sales_person": "sales_person_key",
    "dim_sales_territory": "territory_key",
}


def rebuild_mart(
    spark: SparkSession, source: Source, mart: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the named mart, overwrite its table and return the written rows."""
    table = (warehouse or Warehouse.temporary(spark)).marts.table(mart)
    df = MARTS[mart].rows(spark, build_staging_tables(spark, source))
    layout = MARTS[mart].layout
    return table.replace(df, layout).drop(*layout.partition_by)


def dim_customer(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the customer dimension: surrogate key, customer type and person name."""
    return rebuild_mart(spark, source, "dim_customer", warehouse)


def dim_product(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the product dimension, denormalized with subcategory and category."""
    return rebuild_mart(spark, source, "dim_product", warehouse)


def dim_sales_person(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the sales rep dimension: name, quota, commission and sales figures."""
    return rebuild_mart(spark, source, "dim_sales_person", warehouse)


def dim_sales_territory(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the territory dimension: name, country and region."""
    return rebuild_mart(spark, source, "dim_sales_territory", warehouse)


def fact_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the sales fact: one row per order line, with gross, discount and net amounts."""
    return rebuild_mart(spark, source, "fact_sales", warehouse)


def fact_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the order fact: one row per order, with freight, tax and line totals."""
    return rebuild_mart(spark, source, "fact_orders", warehouse)
