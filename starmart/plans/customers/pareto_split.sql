WITH ranked AS (
    SELECT (coalesce(sum(total_due), 0) * 10000)::HUGEINT AS spend,
           if(row_number() OVER (ORDER BY spend DESC) <= count(*) OVER () // 5, 'Top 20%', 'Bottom 80%')
               AS segment,
           sum(spend) OVER (ORDER BY spend DESC) AS through,
           nullif(sum(spend) OVER (), 0) AS total
    FROM raw_order_header
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT segment, count(spend) AS customers,
       (sum(spend)::DECIMAL(30,0) * 0.0001)::DECIMAL(38,2) AS revenue,
       ((10000 * sum(spend) // max(total))::DECIMAL(30,0) * 0.01)::DECIMAL(38,1) AS pct,
       ((10000 * first(through ORDER BY spend) // max(total))::DECIMAL(30,0) * 0.01)::DECIMAL(38,1)
           AS cumulative_pct
FROM (VALUES ('Top 20%'), ('Bottom 80%')) AS segments (segment)
LEFT JOIN ranked USING (segment)
GROUP BY segment
