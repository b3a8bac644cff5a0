SELECT year(o.order_date)::INTEGER AS year, e.territory_id, count(*) AS order_count,
       sum(o.total_due) AS revenue,
       count(c.customer_id) FILTER (c.territory_id IS DISTINCT FROM e.territory_id) AS moved_orders
FROM (FROM raw_order_header WHERE order_date IS NOT NULL AND customer_id IS NOT NULL) AS o
ASOF JOIN customer_extracts AS e ON o.customer_id = e.customer_id AND o.order_date >= e.extracted_at
LEFT JOIN raw_customer AS c ON c.customer_id = o.customer_id
GROUP BY ALL
