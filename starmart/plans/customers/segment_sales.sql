SELECT c.territory_id,
       MAP {'IN': 'Consumer', 'SC': 'Corporate', 'GC': 'Home Office'}[person_type] AS segment,
       count(*) AS order_count, sum(total_due) AS total_revenue, avg(total_due) AS avg_order_value
FROM raw_order_header
JOIN raw_customer AS c USING (customer_id)
LEFT JOIN raw_person ON business_entity_id = person_id
GROUP BY ALL
