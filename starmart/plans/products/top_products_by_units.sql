SELECT row_number() OVER (ORDER BY sum(order_qty) DESC NULLS LAST, name NULLS LAST)::INTEGER AS position,
       name AS product_name, sum(order_qty)::BIGINT AS total_quantity, sum(line_total) AS total_revenue
FROM raw_order_detail
JOIN raw_product USING (product_id)
GROUP BY name
QUALIFY position <= 10
