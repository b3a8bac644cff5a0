-- uses: categorised_lines
SELECT category_name, order_count, units, total::DECIMAL(38,2) AS revenue,
       ((100000 * millionths // nullif(sum(millionths) OVER (), 0))::DECIMAL(30,0) * 0.001)
           ::DECIMAL(38,2) AS revenue_share_pct
FROM (
    SELECT category_name, count(DISTINCT sales_order_id) AS order_count,
           sum(order_qty)::BIGINT AS units, sum(line_total) AS total,
           (total * 1000000)::HUGEINT AS millionths
    FROM categorised_lines
    GROUP BY category_name
)
