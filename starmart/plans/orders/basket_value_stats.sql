SELECT count(*) AS order_count,
       (((sum(total_due) * 10000)::HUGEINT // nullif(count(*), 0))::DECIMAL(30,0) * 0.0001)
           ::DECIMAL(38,2) AS avg_basket,
       ((min(total_due) FILTER (2 * place >= n) + min(total_due) FILTER (2 * place > n)) * 0.5)
           ::DECIMAL(38,2) AS median_basket,
       min(total_due)::DECIMAL(38,2) AS min_basket,
       max(total_due)::DECIMAL(38,2) AS max_basket
FROM (
    SELECT total_due, row_number() OVER (ORDER BY total_due) AS place, count(*) OVER () AS n
    FROM raw_order_header WHERE total_due IS NOT NULL
)
