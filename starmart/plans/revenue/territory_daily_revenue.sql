SELECT *, sum(daily_revenue) OVER (PARTITION BY territory_id ORDER BY order_date NULLS LAST) AS running_total
FROM (
    SELECT territory_id, name AS territory_name, order_date::DATE AS order_date, sum(total_due) AS daily_revenue
    FROM raw_order_header
    JOIN raw_territory USING (territory_id)
    GROUP BY ALL
)
