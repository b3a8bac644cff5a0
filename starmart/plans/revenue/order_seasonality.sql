SELECT period_type, period::INTEGER AS period, count(*) AS order_count,
       (((sum(total_due) * 10000)::HUGEINT // nullif(count(total_due), 0))::DECIMAL(30,0) * 0.0001)
           ::DECIMAL(38,2) AS avg_revenue
FROM (
    SELECT 'month' AS period_type, month(order_date) AS period, total_due FROM raw_order_header
    UNION ALL
    SELECT 'weekday', dayofweek(order_date), total_due FROM raw_order_header
)
GROUP BY ALL
