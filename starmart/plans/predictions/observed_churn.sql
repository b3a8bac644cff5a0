-- The columns of customer_churn_model that are observed, not predicted.
SELECT customer_id, count(*) FILTER (year(order_date) < 2014) AS frequency,
       (DATE '2014-01-01' - max(order_date::DATE) FILTER (year(order_date) < 2014))::INTEGER
           AS recency_days,
       NOT bool_or(year(order_date) = 2014) AS churned
FROM raw_order_header
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING frequency > 0
