SELECT name AS product_name, sum(line_total) AS staging_amount,
       sum(line_total) FILTER (h.sales_order_id IS NOT NULL) AS star_amount
FROM raw_order_detail
LEFT JOIN raw_product USING (product_id)
LEFT JOIN raw_order_header AS h USING (sales_order_id)
GROUP BY name
HAVING staging_amount IS DISTINCT FROM star_amount
