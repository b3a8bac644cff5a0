"""Data quality suites for the sales warehouse, by layer and model."""

from starmart.operators.checks import (
    accepted_values,
    satisfies,
    primary_key_checks,
    in_range,
    not_blank,
    not_null,
    relationship,
    unique,
)
from starmart.plans.warehouse.dimensions import CALENDAR_END, CALENDAR_START
from starmart.plans.warehouse.marts import DIMENSION_KEYS
from starmart.plans.warehouse.staging import ORDER_STATUSES, UNKNOWN
from starmart.sources.schemas import LINE_KEY

# Accepted values for categorical columns.
CUSTOMER_TYPES = ("individual", "store", UNKNOWN)
PERSON_TYPES = ("SC", "IN", "SP", "EM", "VC", "GC")
REGIONS = ("North America", "Europe", "Pacific")

# Maximum allowed difference between an order's subtotal and the sum of its lines.
SUBTOTAL_TOLERANCE = "0.01"


def _with_source_column_name(name, *checks):
    """Report checks under the source system's column name, since failures are fixed upstream."""
    return [check.reported_as(name) for check in checks]


RAW_CHECKS = {
    "raw_customer": primary_key_checks("customer_id"),
    "raw_person": primary_key_checks("business_entity_id"),
}

MASTER_DATA_CHECKS = {
    "customer": [
        *primary_key_checks("customer_id"),
        not_null("customer_type"),
        accepted_values("customer_type", CUSTOMER_TYPES),
    ],
    "person": [
        *_with_source_column_name(
            "business_entity_id", *primary_key_checks("person_id")
        ),
        not_null("person_type"),
        accepted_values("person_type", PERSON_TYPES),
        not_null("full_name"),
    ],
    "category": [
        *primary_key_checks("product_category_id"),
        *_with_source_column_name("name", *primary_key_checks("category_name")),
    ],
    "subcategory": [
        *primary_key_checks("product_subcategory_id"),
        not_null("product_category_id"),
        relationship("product_category_id", "category"),
    ],
    "product": [
        *primary_key_checks("product_id"),
        *_with_source_column_name("name", not_null("product_name")),
        relationship("product_subcategory_id", "subcategory"),
        in_range("list_price", ">= 0"),
        in_range("standard_cost", ">= 0"),
    ],
    "territory": [
        *primary_key_checks("territory_id"),
        *_with_source_column_name("name", *primary_key_checks("territory_name")),
        *_with_source_column_name(
            "group_name", accepted_values("region_group", REGIONS)
        ),
    ],
    "sales_person": [
        *_with_source_column_name(
            "business_entity_id",
            *primary_key_checks("sales_person_id"),
            relationship("sales_person_id", "person", "person_id"),
        ),
        relationship("territory_id", "territory"),
        in_range("commission_pct", "BETWEEN 0 AND 1"),
    ],
}

ORDER_CHECKS = {
    "order_header": [
        *primary_key_checks("sales_order_id"),
        not_null("order_date"),
        not_null("customer_id"),
        relationship("customer_id", "customer"),
        relationship("territory_id", "territory"),
        relationship("sales_person_id", "sales_person"),
        in_range("total_amount", ">= 0"),
        accepted_values("status_name", [*ORDER_STATUSES.values(), UNKNOWN]),
    ],
    "order_detail": [
        *primary_key_checks("sales_order_detail_id"),
        not_null("sales_order_id"),
        relationship("sales_order_id", "order_header"),
        not_null("product_id"),
        relationship("product_id", "product"),
        not_null("order_qty"),
        in_range("order_qty", "> 0"),
        in_range("unit_price", ">= 0"),
        in_range("line_total", ">= 0"),
    ],
}

STAGING_CHECKS = {**MASTER_DATA_CHECKS, **ORDER_CHECKS}

MART_CHECKS = {
    "dim_date": [*primary_key_checks("date_key"), *primary_key_checks("date_actual")],
    "dim_customer": [
        *primary_key_checks("customer_key"),
        *primary_key_checks("customer_id"),
        accepted_values("customer_type", CUSTOMER_TYPES),
    ],
    "dim_product": [
        *primary_key_checks("product_key"),
        *primary_key_checks("product_id"),
        in_range("list_price", ">= 0"),
    ],
    "dim_sales_person": [
        *primary_key_checks("sales_person_key"),
        *primary_key_checks("sales_person_id"),
    ],
    "dim_sales_territory": [
        *primary_key_checks("territory_key"),
        *primary_key_checks("territory_id"),
    ],
    "fact_sales": [
        unique(*LINE_KEY),
        *(relationship(key, dimension) for dimension, key in DIMENSION_KEYS.items()),
        *map(
            not_null,
            ("date_key", "customer_key", "product_key", "order_qty", "net_amount"),
        ),
        in_range("order_qty", "> 0"),
        in_range("net_amount", ">= 0"),
    ],
}

# Checks a source row must pass so that the staging and mart checks above also pass.
QUARANTINE_CHECKS = {
    "raw_customer": [],
    "raw_person": [
        not_null("person_type"),
        accepted_values("person_type", PERSON_TYPES),
    ],
    "raw_category": primary_key_checks("name"),
    "raw_territory": [
        *primary_key_checks("name"),
        accepted_values("group_name", REGIONS),
    ],
    "raw_subcategory": [
        not_null("product_category_id"),
        relationship("product_category_id", "raw_category"),
    ],
    "raw_product": [
        not_null("name"),
        relationship("product_subcategory_id", "raw_subcategory"),
        in_range("list_price", ">= 0"),
        in_range("standard_cost", ">= 0"),
    ],
    "raw_sales_person": [
        relationship("business_entity_id", "raw_person"),
        relationship("territory_id", "raw_territory"),
        in_range("commission_pct", "BETWEEN 0 AND 1"),
    ],
    "raw_order_header": [
        *map(not_null, ("order_date", "customer_id")),
        in_range(
            "order_date", f">= '{CALENDAR_START}' AND order_date < '{CALENDAR_END}'"
        ),
        relationship("customer_id", "raw_customer"),
        relationship("territory_id", "raw_territory"),
        relationship("sales_person_id", "raw_sales_person", "business_entity_id"),
        in_range("total_due", ">= 0"),
    ],
    "raw_order_detail": [
        unique("sales_order_detail_id"),
        relationship("sales_order_id", "raw_order_header"),
        relationship("product_id", "raw_product"),
        *map(not_null, ("product_id", "order_qty", "line_total")),
        in_range("order_qty", "> 0"),
        in_range("unit_price", ">= 0"),
        in_range("line_total", ">= 0"),
    ],
}

# Checks for the output of `reconciliation.order_totals`.
ORDER_TOTAL_CHECKS = [
    satisfies("subtotal_amount", f"diff <= {SUBTOTAL_TOLERANCE}", "reconciliation")
]

# Non-blocking rules: violations are reported for follow-up but do not fail the build.
ORDER_RULES = {
    "shipped_before_ordered": satisfies("ship_date", "ship_date >= order_date"),
    "total_mismatch": satisfies("total_amount", "total_amount = computed_total"),
}
PRODUCT_RULES = {
    "price_not_above_cost": satisfies("list_price", "list_price > standard_cost"),
    "blank_color": not_blank("color"),
}
