SELECT customer_id, territory_id, count(*) AS occurrences,
       count(DISTINCT origin)::INTEGER AS source_count
FROM (
    SELECT customer_id, territory_id, 'customers' AS origin FROM raw_customer
    UNION ALL SELECT customer_id, territory_id, 'orders' FROM raw_order_header
    UNION ALL SELECT customer_id, territory_id, 'extracts' FROM customer_extracts
)
GROUP BY ALL
