-- uses: sales_lines
SELECT business_entity_id AS sales_person_id, year, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(line_total), 0) AS net_amount, sales_quota,
       net_amount::DOUBLE / nullif(sales_quota, 0)::DOUBLE AS attainment
FROM (
    SELECT *, unnest((SELECT list(DISTINCT year(order_date)::INTEGER) FROM sales_lines WHERE order_date IS NOT NULL)) AS year
    FROM raw_sales_person
)
LEFT JOIN sales_lines AS l ON l.sales_person_id = business_entity_id AND year(order_date) = year
GROUP BY business_entity_id, year, sales_quota
