WITH named AS (SELECT sales_order_id, name FROM raw_order_detail JOIN raw_product USING (product_id))
SELECT one.name AS product_1, other.name AS product_2, count(*) AS bought_together
FROM named AS one
JOIN named AS other USING (sales_order_id)
WHERE one.name < other.name
GROUP BY ALL
HAVING bought_together > 50
ORDER BY bought_together DESC, product_1, product_2
LIMIT 15
