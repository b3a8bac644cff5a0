-- uses: sales_lines, dim_product
SELECT product_id, product_name, category_name, count(*) AS line_count, count(gain) AS costed_lines,
       sum(line_total) FILTER (gain IS NOT NULL) AS net_amount, sum(cost) FILTER (gain IS NOT NULL) AS cost_amount,
       sum(gain) AS margin, margin::DOUBLE / nullif(net_amount, 0)::DOUBLE AS margin_rate,
       count(*) FILTER (gain < 0) AS loss_lines
FROM (
    SELECT *, order_qty * standard_cost AS cost, line_total - cost AS gain
    FROM sales_lines JOIN dim_product USING (product_id)
)
GROUP BY product_id, product_name, category_name
