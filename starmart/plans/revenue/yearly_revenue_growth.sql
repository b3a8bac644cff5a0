-- Dividing whole numbers keeps the percentage exact until it is rounded.
SELECT year, total::DECIMAL(38,2) AS revenue,
       ((10000 * (units - earlier) // nullif(earlier, 0))::DECIMAL(30,0) * 0.01)::DECIMAL(38,1) AS yoy_pct
FROM (
    SELECT year(order_date)::INTEGER AS year, sum(total_due) AS total,
           (total * 10000)::HUGEINT AS units, lag(units) OVER (ORDER BY min(order_date)) AS earlier
    FROM raw_order_header
    WHERE order_date IS NOT NULL
    GROUP BY 1
)
