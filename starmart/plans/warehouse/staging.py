"""Staging models: one per raw table, renaming, casting and deriving columns row by row.

Models never join, filter or clean rows, so data tests can detect every source data quality issue.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.ingest import attach_raw_tables
from starmart.sources.tables import LazyTables, Source, read_table
from starmart.storage.warehouse import Layer, Warehouse

# Order status names by status code.
ORDER_STATUSES = {
    1: "in process",
    2: "approved",
    3: "backordered",
    4: "rejected",
    5: "shipped",
    6: "cancelled",
}
UNKNOWN = "unknown"


@dataclass(frozen=True)
class StagingModel:
    """A projection of a raw table, written in SQL so it can also define a persistent view."""

    raw_table: str
    columns: tuple[str, ...]

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Apply the projection to a DataFrame with the raw table's columns."""
        return raw_df.selectExpr(*self.columns)

    def publish(
        self, warehouse: Warehouse, name: str, over: Layer | None = None
    ) -> None:
        """Create a staging view on the model's table in the `over` layer (raw by default)."""
        table = (warehouse.raw if over is None else over).qualified(self.raw_table)
        query = f"SELECT {', '.join(self.columns)} FROM {table}"
        warehouse.staging.create_view(name, query)


def _sales_model(raw_table: str, *columns: str) -> StagingModel:
    return StagingModel(raw_table, (*columns, "modified_date AS source_modified_at"))


_STATUS_CASES = " ".join(
    f"WHEN {code} THEN '{name}'" for code, name in ORDER_STATUSES.items()
)
_NAME_PARTS = "array(trim(first_name), trim(middle_name), trim(last_name))"

SALES_MODELS = {
    "customer": _sales_model(
        "raw_customer",
        "customer_id",
        "person_id",
        "store_id",
        "territory_id",
        f"nvl2(person_id, 'individual', nvl2(store_id, 'store', '{UNKNOWN}')) AS customer_type",
    ),
    "person": _sales_model(
        "raw_person",
        "business_entity_id AS person_id",
        "person_type",
        "title",
        "first_name",
        "middle_name",
        "last_name",
        "suffix",
        f"array_join(array_remove({_NAME_PARTS}, ''), ' ') AS full_name",
        "email_promotion",
    ),
    "product": _sales_model(
        "raw_product",
        "product_id",
        "name AS product_name",
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "size",
        "weight",
        "product_line",
        "class AS product_class",
        "style AS product_style",
        "product_subcategory_id",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
        "coalesce(sell_end_date, discontinued_date) IS NULL AS is_active",
    ),
    "subcategory": _sales_model(
        "raw_subcategory",
        "product_subcategory_id",
        "product_category_id",
        "name AS subcategory_name",
    ),
    "category": _sales_model(
        "raw_category", "product_category_id", "name AS category_name"
    ),
    "territory": _sales_model(
        "raw_territory",
        "territory_id",
        "name AS territory_name",
        "country_region_code",
        "group_name AS region_group",
        "sales_ytd",
        "sales_last_year",
        "cost_ytd",
        "cost_last_year",
    ),
    "sales_person": _sales_model(
        "raw_sales_person",
        "business_entity_id AS sales_person_id",
        "territory_id",
        "sales_quota",
        "bonus",
        "commission_pct",
        "sales_ytd",
        "sales_last_year",
    ),
    "order_header": _sales_model(
        "raw_order_header",
        "sales_order_id",
        "customer_id",
        "sales_person_id",
        "territory_id",
        "date(order_date) AS order_date",
        "date(due_date) AS due_date",
        "date(ship_date) AS ship_date",
        "online_order_flag AS is_online",
        "sales_order_number",
        "purchase_order_number",
        "account_number",
        "sub_total AS subtotal_amount",
        "tax_amt AS tax_amount",
        "freight AS freight_amount",
        "total_due AS total_amount",
        "sub_total + tax_amt + freight AS computed_total",
        "status",
        f"CASE status {_STATUS_CASES} ELSE '{UNKNOWN}' END AS status_name",
    ),
    "order_detail": _sales_model(
        "raw_order_detail",
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
        "carrier_tracking_number",
    ),
}


def build_staging_tables(
    spark: SparkSession, source: Source
) -> Mapping[str, DataFrame]:
    """Lazily build the sales staging DataFrames from a source, without creating views."""

    def build_table(name: str) -> DataFrame:
        model = SALES_MODELS[name]
        return model.apply(read_table(spark, source, model.raw_table))

    return LazyTables(SALES_MODELS, build_table)


def publish_staging(warehouse: Warehouse, source: Source) -> None:
    """Attach the source as the warehouse's raw layer and create the nine staging views on it."""
    attach_raw_tables(warehouse, source)
    for name, model in SALES_MODELS.items():
        model.publish(warehouse, name)


def staging_build(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    show: str = "order_header",
) -> DataFrame:
    """Publish the nine staging views and return the one named by `show`."""
    warehouse = warehouse or Warehouse.temporary(spark)
    publish_staging(warehouse, source)
    return warehouse.staging[show]
