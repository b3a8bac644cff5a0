SELECT 'shipped_before_ordered' AS rule, sales_order_id AS record_id
FROM raw_order_header WHERE ship_date::DATE < order_date::DATE
UNION ALL
SELECT 'total_mismatch', sales_order_id
FROM raw_order_header WHERE sub_total + tax_amt + freight <> total_due
UNION ALL
SELECT 'price_not_above_cost', product_id FROM raw_product WHERE list_price <= standard_cost
UNION ALL
SELECT 'blank_color', product_id
FROM raw_product WHERE color IS NULL OR regexp_full_match(color, '[ \t\r\n]*')
