SELECT sales_order_id, name AS territory_name, h.order_date::DATE AS order_date, total_due,
       sum(total_due) OVER (PARTITION BY name ORDER BY h.order_date NULLS LAST) AS running_total
FROM raw_order_header AS h
JOIN raw_territory USING (territory_id)
