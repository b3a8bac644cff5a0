-- uses: sales_lines
-- The checks that every correct build passes come first.
SELECT model, column_name, unnest(check_types) AS check_type, 0::BIGINT AS failures
FROM (
    SELECT model, unnest(column_names) AS column_name, check_types
    FROM (VALUES
        ('dim_date', ['date_key', 'date_actual'], ['unique', 'not_null']),
        ('dim_customer', ['customer_key', 'customer_id'], ['unique', 'not_null']),
        ('dim_customer', ['customer_type'], ['accepted_values']),
        ('dim_product', ['product_key', 'product_id'], ['unique', 'not_null']),
        ('dim_sales_person', ['sales_person_key', 'sales_person_id'], ['unique', 'not_null']),
        ('dim_sales_territory', ['territory_key', 'territory_id'], ['unique', 'not_null']),
        ('fact_sales', ['date_key', 'customer_key', 'product_key'], ['not_null']),
        ('fact_sales', ['sales_order_id,sales_order_detail_id'], ['unique_combination'])
    ) AS passing (model, column_names, check_types)
)
UNION ALL SELECT 'dim_product', 'list_price', 'range', count(*) FROM raw_product WHERE list_price < 0
UNION ALL SELECT 'fact_sales', 'order_qty', 'not_null', count(*) - count(order_qty) FROM sales_lines
UNION ALL SELECT 'fact_sales', 'order_qty', 'range', count(*) FROM sales_lines WHERE order_qty <= 0
UNION ALL SELECT 'fact_sales', 'net_amount', 'not_null', count(*) - count(line_total) FROM sales_lines
UNION ALL SELECT 'fact_sales', 'net_amount', 'range', count(*) FROM sales_lines WHERE line_total < 0
UNION ALL SELECT 'fact_sales', 'date_key', 'relationships', count(*)
          FROM sales_lines WHERE (year(order_date) BETWEEN 2010 AND 2030) IS NOT TRUE
UNION ALL SELECT 'fact_sales', 'customer_key', 'relationships', count(*)
          FROM sales_lines ANTI JOIN raw_customer USING (customer_id)
UNION ALL SELECT 'fact_sales', 'product_key', 'relationships', count(*)
          FROM sales_lines ANTI JOIN raw_product USING (product_id)
UNION ALL SELECT 'fact_sales', 'territory_key', 'relationships', count(territory_id)
          FROM sales_lines ANTI JOIN raw_territory USING (territory_id)
UNION ALL SELECT 'fact_sales', 'sales_person_key', 'relationships', count(sales_person_id)
          FROM sales_lines ANTI JOIN raw_sales_person ON sales_person_id = business_entity_id
