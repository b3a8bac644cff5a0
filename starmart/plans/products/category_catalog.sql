-- uses: categorised_products
SELECT category_name, count(*) AS product_count,
       (((sum(list_price) * 10000)::HUGEINT // nullif(count(list_price), 0))::DECIMAL(30,0) * 0.0001)
           ::DECIMAL(38,2) AS avg_price,
       count(*) FILTER (list_price >= 500) AS expensive_products,
       count(*) FILTER (list_price < 500) AS affordable_products
FROM categorised_products
GROUP BY ALL
