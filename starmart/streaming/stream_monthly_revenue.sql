-- uses: sales_lines
SELECT date_trunc('month', order_date)::DATE AS month, group_name AS region_group,
       count(*) AS line_count, sum(line_total) AS net_amount
FROM sales_lines
LEFT JOIN raw_territory USING (territory_id)
GROUP BY ALL
