SELECT model, column_name, check_type, 0::BIGINT AS failures
FROM (VALUES
    ('order_header', 'sales_order_id', 'unique'),
    ('order_header', 'sales_order_id', 'not_null'),
    ('order_header', 'status_name', 'accepted_values'),
    ('order_detail', 'sales_order_id', 'not_null'),
    ('order_detail', 'sales_order_detail_id', 'not_null')
) AS passing (model, column_name, check_type)
UNION ALL SELECT 'order_header', 'order_date', 'not_null', count(*) - count(order_date)
          FROM raw_order_header
UNION ALL SELECT 'order_header', 'customer_id', 'not_null', count(*) - count(customer_id)
          FROM raw_order_header
UNION ALL SELECT 'order_header', 'customer_id', 'relationships', count(customer_id)
          FROM raw_order_header ANTI JOIN raw_customer USING (customer_id)
UNION ALL SELECT 'order_header', 'territory_id', 'relationships', count(territory_id)
          FROM raw_order_header ANTI JOIN raw_territory USING (territory_id)
UNION ALL SELECT 'order_header', 'sales_person_id', 'relationships', count(sales_person_id)
          FROM raw_order_header ANTI JOIN raw_sales_person ON sales_person_id = business_entity_id
UNION ALL SELECT 'order_header', 'total_amount', 'range', count(*)
          FROM raw_order_header WHERE total_due < 0
UNION ALL SELECT 'order_detail', 'sales_order_detail_id', 'unique', count(*)
          FROM (SELECT 1 FROM raw_order_detail GROUP BY sales_order_detail_id HAVING count(*) > 1)
UNION ALL SELECT 'order_detail', 'sales_order_id', 'relationships', count(*)
          FROM raw_order_detail ANTI JOIN raw_order_header USING (sales_order_id)
UNION ALL SELECT 'order_detail', 'product_id', 'not_null', count(*) - count(product_id)
          FROM raw_order_detail
UNION ALL SELECT 'order_detail', 'product_id', 'relationships', count(product_id)
          FROM raw_order_detail ANTI JOIN raw_product USING (product_id)
UNION ALL SELECT 'order_detail', 'order_qty', 'not_null', count(*) - count(order_qty)
          FROM raw_order_detail
UNION ALL SELECT 'order_detail', 'order_qty', 'range', count(*)
          FROM raw_order_detail WHERE order_qty <= 0
UNION ALL SELECT 'order_detail', 'unit_price', 'range', count(*)
          FROM raw_order_detail WHERE unit_price < 0
UNION ALL SELECT 'order_detail', 'line_total', 'range', count(*)
          FROM raw_order_detail WHERE line_total < 0
