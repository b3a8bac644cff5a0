-- uses: described_sales_lines
SELECT sales_order_id, sales_order_detail_id, product_name, order_date::DATE AS order_date,
       customer_id, customer_name, territory_name, order_qty, line_total AS net_amount
FROM described_sales_lines
WHERE product_name = (
    SELECT product_name
    FROM described_sales_lines
    WHERE product_name IS NOT NULL AND line_total IS NOT NULL
    GROUP BY product_name
    ORDER BY sum(line_total) DESC, product_name
    LIMIT 1
)
