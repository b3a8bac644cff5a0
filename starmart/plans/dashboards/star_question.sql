-- uses: sales_lines, dim_product, dim_sales_territory, dim_customer, dim_sales_person
WITH facts AS (
    SELECT l.*, subcategory_name, color, email_promotion, region_group, country_region_code, sales_quota,
           (unit_price * order_qty)::DECIMAL(25,4) AS gross,
           if(year(order_date) BETWEEN 2010 AND 2030, order_date::DATE, NULL) AS day
    FROM sales_lines AS l
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_sales_territory USING (territory_id)
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_sales_person USING (sales_person_id)
), asked AS (
    SELECT 'discounts' AS question, year(day)::VARCHAR AS label_1, subcategory_name AS label_2, color AS label_3, *
    FROM facts WHERE year(day) IN (2012, 2013) AND NOT online_order_flag
    UNION ALL
    SELECT 'promotion', email_promotion::VARCHAR, dayname(day), NULL, *
    FROM facts WHERE region_group IN ('Europe', 'Pacific')
    UNION ALL
    SELECT 'reps', country_region_code, NULL, NULL, * FROM facts WHERE sales_quota IS NOT NULL
    UNION ALL
    SELECT 'total', NULL, NULL, NULL, * FROM facts
    UNION ALL BY NAME
    SELECT 'total' AS question
)
SELECT question, label_1, label_2, label_3, count(sales_order_id) AS line_count,
       count(DISTINCT sales_order_id) AS order_count, sum(order_qty)::BIGINT AS units, sum(gross) AS gross_amount,
       sum(gross * unit_price_discount) AS discount_amount, sum(line_total) AS net_amount
FROM asked
GROUP BY ALL
