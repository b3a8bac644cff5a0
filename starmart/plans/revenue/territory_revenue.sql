SELECT name AS territory_name, group_name AS region, count(*) AS order_count,
       round(sum(total_due), 2) AS revenue
FROM raw_order_header
JOIN raw_territory USING (territory_id)
GROUP BY ALL
