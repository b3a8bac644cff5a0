SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since_first,
       count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM raw_order_header
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
WHERE months_since_first <= 12
GROUP BY ALL
