SELECT unnest(['staging', 'fact']) AS layer, *
FROM (
    SELECT sales_order_id, sub_total AS subtotal_amount, sum(line_total) AS lines_sum,
           abs(sum(line_total) - sub_total) AS diff
    FROM raw_order_header
    JOIN raw_order_detail USING (sales_order_id)
    GROUP BY sales_order_id, sub_total
    HAVING diff > 0.01
)
