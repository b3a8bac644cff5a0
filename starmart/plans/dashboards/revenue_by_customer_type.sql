-- uses: described_sales_lines
SELECT customer_type, sum(line_total) AS net_amount, count(*) AS line_count
FROM described_sales_lines
GROUP BY ALL
