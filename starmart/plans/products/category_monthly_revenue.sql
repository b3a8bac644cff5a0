-- uses: categorised_lines
SELECT date_trunc('month', order_date)::DATE AS month, category_name,
       sum(line_total)::DECIMAL(38,2) AS revenue
FROM categorised_lines
JOIN raw_order_header USING (sales_order_id)
GROUP BY ALL
