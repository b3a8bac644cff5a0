-- uses: categorised_lines
WITH placed AS (
    SELECT sales_order_id, total_due, name AS territory_name
    FROM raw_order_header JOIN raw_territory USING (territory_id)
), best AS (
    SELECT DISTINCT ON (territory_name) territory_name, category_name AS top_category
    FROM placed JOIN categorised_lines USING (sales_order_id)
    GROUP BY territory_name, category_name
    ORDER BY sum(line_total) DESC NULLS LAST, category_name NULLS LAST
)
SELECT territory_name, count(*) AS order_count, sum(total_due) AS total_revenue,
       (((sum(total_due) * 10000)::HUGEINT // nullif(count(total_due), 0))::DECIMAL(30,0) * 0.0001)
           ::DECIMAL(38,2) AS avg_order_value,
       top_category
FROM placed JOIN best USING (territory_name)
GROUP BY ALL
