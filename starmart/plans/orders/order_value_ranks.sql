SELECT sales_order_id, total_due,
       rank() OVER by_value AS value_rank, dense_rank() OVER by_value AS value_dense_rank,
       ((excess // nullif(n, 0))::DECIMAL(30,0) * 0.0001)::DECIMAL(38,2) AS diff_from_avg,
       excess > 0 AS above_average
FROM (
    SELECT *, (total_due * 10000)::HUGEINT AS units, count(total_due) OVER () AS n,
           units * n - sum(units) OVER () AS excess
    FROM raw_order_header
)
WINDOW by_value AS (ORDER BY total_due DESC NULLS LAST)
