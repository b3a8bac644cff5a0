-- uses: categorised_products
SELECT * FROM raw_order_detail JOIN categorised_products USING (product_id)
