-- uses: categorised_lines, basket_value_stats
SELECT panel, label, value::DECIMAL(38,2) AS value
FROM (
    SELECT 'kpi' AS panel, 'total_revenue_mio' AS label, round(sum(total_due) * 0.000001, 2) AS value
    FROM raw_order_header
    UNION ALL SELECT 'kpi', 'total_orders', count(*) FROM raw_order_header
    UNION ALL SELECT 'kpi', 'avg_order_value', avg_basket FROM basket_value_stats
    UNION ALL SELECT 'kpi', 'unique_customers', count(DISTINCT customer_id) FROM raw_order_header
    UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), round(sum(total_due), 2)
              FROM raw_order_header GROUP BY 2
    UNION ALL SELECT 'year', strftime(order_date, '%Y'), round(sum(total_due))::DECIMAL(38,2)
              FROM raw_order_header GROUP BY 2
    UNION ALL SELECT 'category', category_name, round(sum(line_total), 2)
              FROM categorised_lines GROUP BY 2
    UNION ALL (
        SELECT 'territory', name, round(sum(total_due), 2)
        FROM raw_order_header JOIN raw_territory USING (territory_id)
        GROUP BY name ORDER BY sum(total_due) DESC NULLS LAST, name NULLS LAST LIMIT 6
    )
)
