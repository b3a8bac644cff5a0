-- uses: described_sales_lines
SELECT region_group, category_name, sum(line_total) AS net_amount, count(*) AS line_count
FROM described_sales_lines
GROUP BY ALL
