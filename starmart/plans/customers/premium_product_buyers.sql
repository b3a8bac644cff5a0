SELECT customer_id, c.account_number, count(DISTINCT sales_order_id) AS order_count,
       count(DISTINCT sales_order_id)
           FILTER (list_price * priced > 2 * catalogue_value) AS premium_orders
FROM raw_customer AS c
JOIN raw_order_header USING (customer_id)
LEFT JOIN raw_order_detail USING (sales_order_id)
LEFT JOIN (
    SELECT product_id, list_price, count(list_price) OVER () AS priced,
           sum(list_price) OVER () AS catalogue_value
    FROM raw_product
) USING (product_id)
GROUP BY ALL
HAVING premium_orders > 0
