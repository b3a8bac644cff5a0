-- uses: fact_orders, staging_build
SELECT date_key, customer_key,
       coalesce(md5(product_id::VARCHAR), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS product_key,
       territory_key, sales_person_key, sales_order_id, sales_order_detail_id, sales_order_number,
       status_name AS order_status, is_online, order_qty, unit_price, unit_price_discount, line_total,
       (unit_price * order_qty)::DECIMAL(25,4) AS gross_amount,
       gross_amount * unit_price_discount AS discount_amount,
       line_total AS net_amount
FROM raw_order_detail
JOIN fact_orders USING (sales_order_id)
JOIN staging_build USING (sales_order_id)
