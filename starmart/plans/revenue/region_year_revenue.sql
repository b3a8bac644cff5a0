SELECT group_name AS region, year(order_date)::INTEGER AS year, count(*) AS order_count,
       sum(total_due)::DECIMAL(38,2) AS revenue
FROM raw_order_header
JOIN raw_territory USING (territory_id)
GROUP BY ALL
