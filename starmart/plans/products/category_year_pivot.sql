-- uses: categorised_lines
SELECT category_name,
       coalesce(sum(line_total) FILTER (year(order_date) = 2011), 0) AS y2011,
       coalesce(sum(line_total) FILTER (year(order_date) = 2012), 0) AS y2012,
       coalesce(sum(line_total) FILTER (year(order_date) = 2013), 0) AS y2013,
       coalesce(sum(line_total) FILTER (year(order_date) = 2014), 0) AS y2014
FROM categorised_lines
JOIN raw_order_header USING (sales_order_id)
GROUP BY ALL
