-- uses: described_sales_lines
WITH facts AS (
    FROM described_sales_lines WHERE order_date::DATE BETWEEN '2011-07-01' AND '2014-06-30'
)
SELECT 'month' AS card, strftime(order_date, '%Y-%m') AS label, NULL::VARCHAR AS sublabel,
       sum(line_total) AS net_amount, count(*) AS line_count, NULL::BIGINT AS customer_count
FROM facts GROUP BY 2
UNION ALL (
    SELECT 'top_products', product_name, NULL, sum(line_total), count(*), NULL
    FROM facts GROUP BY 2 ORDER BY 4 DESC NULLS LAST, 2 NULLS LAST LIMIT 10
)
UNION ALL
SELECT 'region_category', region_group, category_name, sum(line_total), count(*), NULL
FROM facts GROUP BY 2, 3
UNION ALL
SELECT 'leaderboard', sales_person_name, NULL, sum(line_total), count(*), count(DISTINCT [customer_id])
FROM facts WHERE sales_person_name <> '' GROUP BY 2
