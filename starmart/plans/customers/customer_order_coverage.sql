SELECT customer_id, sales_order_id,
       CASE WHEN c.customer_id IS NULL THEN 'order_only'
            WHEN sales_order_id IS NULL THEN 'customer_only' ELSE 'both' END AS match_type,
       c.account_number, total_due
FROM raw_order_header
FULL JOIN raw_customer AS c USING (customer_id)
