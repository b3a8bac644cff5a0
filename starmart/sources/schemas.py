"""Schemas for the source tables and CSV folders."""

from pyspark.sql.types import StructType

MONEY_TYPE = "decimal(19,4)"

_ORDER_LINE_SCHEMA = f"""
    sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string,
    order_qty smallint, product_id bigint, special_offer_id bigint, unit_price {MONEY_TYPE},
    unit_price_discount {MONEY_TYPE}, line_total decimal(38,6), modified_date timestamp_ntz"""

TABLE_SCHEMAS = {
    "raw_order_detail": _ORDER_LINE_SCHEMA,
    "raw_order_header": f"""
        sales_order_id bigint, revision_number smallint, order_date timestamp_ntz,
        due_date timestamp_ntz, ship_date timestamp_ntz, status smallint,
        online_order_flag boolean, sales_order_number string, purchase_order_number string,
        account_number string, customer_id bigint, sales_person_id bigint, territory_id bigint,
        bill_to_address_id bigint, ship_to_address_id bigint, ship_method_id bigint,
        credit_card_id bigint, credit_card_approval_code string, currency_rate_id bigint,
        sub_total {MONEY_TYPE}, tax_amt {MONEY_TYPE}, freight {MONEY_TYPE}, total_due {MONEY_TYPE}, comment string,
        modified_date timestamp_ntz""",
    "raw_customer": """
        customer_id bigint, person_id bigint, store_id bigint, territory_id bigint,
        account_number string, rowguid string, modified_date timestamp_ntz""",
    "raw_person": """
        business_entity_id bigint, person_type string, name_style boolean, title string,
        first_name string, middle_name string, last_name string, suffix string,
        email_promotion int, parent_id bigint, demographics string, modified_date timestamp_ntz""",
    "raw_product": f"""
        product_id bigint, name string, product_number string, make_flag boolean,
        finished_goods_flag boolean, color string, safety_stock_level smallint,
        reorder_point smallint, standard_cost {MONEY_TYPE}, list_price {MONEY_TYPE}, size string,
        size_unit_measure_code string, weight_unit_measure_code string, weight decimal(8,2),
        days_to_manufacture int, product_line string, class string, style string,
        product_subcategory_id bigint, product_model_id bigint, sell_start_date timestamp_ntz,
        sell_end_date timestamp_ntz, discontinued_date timestamp_ntz,
        modified_date timestamp_ntz""",
    "raw_subcategory": """
        product_subcategory_id bigint, product_category_id bigint, name string,
        modified_date timestamp_ntz""",
    "raw_category": "product_category_id bigint, name string, modified_date timestamp_ntz",
    "raw_territory": f"""
        territory_id bigint, name string, country_region_code string, group_name string,
        sales_ytd {MONEY_TYPE}, sales_last_year {MONEY_TYPE}, cost_ytd {MONEY_TYPE}, cost_last_year {MONEY_TYPE},
        modified_date timestamp_ntz""",
    "raw_sales_person": f"""
        business_entity_id bigint, territory_id bigint, sales_quota {MONEY_TYPE}, bonus {MONEY_TYPE},
        commission_pct decimal(10,4), sales_ytd {MONEY_TYPE}, sales_last_year {MONEY_TYPE},
        modified_date timestamp_ntz""",
    "order_detail_updates": f"update_id bigint, extract_no int, {_ORDER_LINE_SCHEMA}",
    "customer_extracts": """
        customer_id bigint, person_id bigint, store_id bigint, territory_id bigint,
        account_number string, modified_date timestamp_ntz, extracted_at timestamp_ntz""",
    "csv_lines": "file_name string, folder string, line_no bigint, line_text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

LINE_KEY = ("sales_order_id", "sales_order_detail_id")

# Primary keys of the nine sales system tables.
SALES_TABLE_KEYS = {
    "raw_order_detail": LINE_KEY,
    "raw_order_header": ("sales_order_id",),
    "raw_customer": ("customer_id",),
    "raw_person": ("business_entity_id",),
    "raw_product": ("product_id",),
    "raw_subcategory": ("product_subcategory_id",),
    "raw_category": ("product_category_id",),
    "raw_territory": ("territory_id",),
    "raw_sales_person": ("business_entity_id",),
}

# Source columns that no model uses: a row identifier, questionnaire XML and the referrer ID.
EXCLUDED_COLUMNS = ("rowguid", "demographics", "parent_id")

CSV_FOLDER_SCHEMAS = {
    "books": "book_id bigint, title string, author string, genre string, published_year int",
    "members": "member_id bigint, full_name string, joined_at date, membership_tier string",
    "loans": "loan_id bigint, book_id bigint, member_id bigint, loaned_at date, returned_at date",
    "rates": """
        currency_rate_id bigint, timestamp bigint, currency_code string, exchange_rate double""",
}


def raw_schema(table_name: str) -> StructType:
    """Return the raw-layer schema of a source table, omitting `EXCLUDED_COLUMNS`."""
    source_schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return StructType(
        [field for field in source_schema if field.name not in EXCLUDED_COLUMNS]
    )
