-- uses: sales_lines
SELECT sales_order_id, count(*) AS orphan_lines, sum(line_total) AS lost_amount,
       (SELECT count(*) FROM raw_order_detail) AS detail_rows,
       (SELECT count(*) FROM sales_lines) AS fact_rows
FROM raw_order_detail
ANTI JOIN raw_order_header USING (sales_order_id)
GROUP BY sales_order_id
