WITH everyday AS (
    SELECT (dayofweek(order_date) + 1) || '-' || dayname(order_date) AS weekday, total_due
    FROM raw_order_header
    WHERE order_date IS NOT NULL AND total_due < 5000
), boxes AS (
    SELECT weekday, [
        sorted[1 + steps * k // 4]
        + (sorted[1 + (steps * k + 3) // 4] - sorted[1 + steps * k // 4]) * (steps * k % 4)::TINYINT * 0.25
        FOR k IN [1, 2, 3]
    ] AS q
    FROM (
        SELECT weekday, list(total_due ORDER BY total_due) AS sorted, count(*) - 1 AS steps
        FROM everyday GROUP BY weekday
    )
)
SELECT weekday, count(*) AS order_count, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
       min(total_due) FILTER (inside) AS lower_whisker, max(total_due) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, total_due BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM everyday JOIN boxes USING (weekday)
)
GROUP BY weekday, q
