-- uses: categorised_products
SELECT product_id, category_name, product_name, list_price,
       row_number() OVER (PARTITION BY category_name ORDER BY list_price DESC, product_id)::INTEGER
           AS row_num,
       rank() OVER by_price::INTEGER AS price_rank,
       dense_rank() OVER by_price::INTEGER AS price_dense_rank,
       if(list_price < 300, 'Budget', if(list_price < 1000, 'Mid-range', 'Premium')) AS price_category
FROM categorised_products
WHERE list_price > 0
WINDOW by_price AS (PARTITION BY category_name ORDER BY list_price DESC)
QUALIFY row_num <= 3
