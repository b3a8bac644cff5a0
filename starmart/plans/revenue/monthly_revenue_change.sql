SELECT *, revenue - prev_month_revenue AS change_abs,
       100 * change_abs::DOUBLE / nullif(prev_month_revenue, 0) AS change_pct
FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count, sum(total_due) AS revenue,
           lag(revenue) OVER (ORDER BY min(order_date)) AS prev_month_revenue
    FROM raw_order_header
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
