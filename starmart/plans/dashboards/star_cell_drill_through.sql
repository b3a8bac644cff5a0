-- uses: described_sales_lines
WITH facts AS (
    FROM described_sales_lines WHERE order_date::DATE BETWEEN '2011-07-01' AND '2014-06-30'
), opened AS (
    SELECT 'month' AS cell, * FROM facts WHERE strftime(order_date, '%Y-%m') = '2013-03'
    UNION ALL
    SELECT 'region_category', * FROM facts WHERE region_group = 'Europe' AND category_name IS NULL
    UNION ALL
    SELECT 'customer_type', * FROM facts WHERE customer_type = 'store'
)
SELECT cell, sales_order_id, sales_order_detail_id, order_date::DATE AS order_date, product_name,
       line_total AS net_amount, c.customer_id, customer_type, store_id, customer_name
FROM opened
LEFT JOIN raw_customer AS c ON c.customer_id = opened.customer_id
