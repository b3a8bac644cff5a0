SELECT sale_date, daily_total,
       (((sum(daily_total) OVER week * 10000)::HUGEINT // nullif(count(daily_total) OVER week, 0))
           ::DECIMAL(30,0) * 0.0001)::DECIMAL(38,2) AS moving_avg_7d,
       sum(daily_total) OVER (ORDER BY sale_date) AS running_total,
       row_number() OVER (ORDER BY daily_total DESC NULLS LAST, sale_date) AS revenue_rank
FROM (
    SELECT order_date::DATE AS sale_date, sum(total_due) AS daily_total
    FROM raw_order_header WHERE order_date IS NOT NULL GROUP BY ALL
)
WINDOW week AS (ORDER BY sale_date ROWS 6 PRECEDING)
