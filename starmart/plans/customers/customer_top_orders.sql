SELECT sales_order_id, customer_id, order_date, total_due,
       row_number() OVER largest_first::INTEGER AS rank_in_customer
FROM raw_order_header
WHERE customer_id IS NOT NULL
WINDOW largest_first AS (PARTITION BY customer_id ORDER BY total_due DESC NULLS LAST, sales_order_id)
QUALIFY rank_in_customer <= 3
