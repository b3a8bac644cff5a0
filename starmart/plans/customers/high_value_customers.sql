SELECT sales_order_id, customer_id, c.account_number, count(*) OVER theirs AS order_count,
       sum(total_due) OVER theirs AS total_amount, max(total_due) OVER theirs AS highest_order
FROM raw_order_header
JOIN raw_customer AS c USING (customer_id)
WINDOW theirs AS (PARTITION BY customer_id)
QUALIFY total_amount > 2000 AND total_due = highest_order
