-- uses: sales_lines
SELECT 'fact_sales' AS mart, count(*) AS row_count, count(*) AS fact_lines,
       coalesce(sum(line_total), 0) AS net_amount
FROM sales_lines
UNION ALL
SELECT 'dim_date', 7670, count(*), coalesce(sum(line_total), 0)
FROM sales_lines WHERE year(order_date) BETWEEN 2010 AND 2030
UNION ALL
SELECT 'dim_customer', (SELECT count(*) FROM raw_customer), count(*), coalesce(sum(line_total), 0)
FROM sales_lines SEMI JOIN raw_customer USING (customer_id)
UNION ALL
SELECT 'dim_product', (SELECT count(*) FROM raw_product), count(*), coalesce(sum(line_total), 0)
FROM sales_lines SEMI JOIN raw_product USING (product_id)
UNION ALL
SELECT 'dim_sales_person', (SELECT count(*) FROM raw_sales_person), count(*),
       coalesce(sum(line_total), 0)
FROM sales_lines SEMI JOIN raw_sales_person ON sales_person_id = business_entity_id
UNION ALL
SELECT 'dim_sales_territory', (SELECT count(*) FROM raw_territory), count(*),
       coalesce(sum(line_total), 0)
FROM sales_lines SEMI JOIN raw_territory USING (territory_id)
