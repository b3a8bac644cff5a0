-- uses: categorised_products, categorised_lines
SELECT category_name, subcategory_name, count(product_id) AS product_count,
       coalesce(sum(order_qty), 0)::BIGINT AS total_quantity,
       coalesce(sum(line_total), 0)::DECIMAL(38,2) AS total_revenue,
       (((sum(list_price) * 10000)::HUGEINT // nullif(count(list_price), 0))::DECIMAL(30,0) * 0.0001)
           ::DECIMAL(38,2) AS avg_list_price
FROM (
    FROM categorised_products
    UNION ALL BY NAME
    SELECT category_name, subcategory_name, order_qty, line_total FROM categorised_lines
)
WHERE category_name IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC, category_name, subcategory_name NULLS LAST
LIMIT 10
