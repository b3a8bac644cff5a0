SELECT md5(product_id::VARCHAR) AS product_key, product_id, p.name AS product_name, product_number,
       color, size, weight, product_line, class AS product_class, style AS product_style,
       standard_cost, list_price, product_subcategory_id, s.name AS subcategory_name,
       product_category_id, c.name AS category_name,
       sell_start_date, sell_end_date, discontinued_date,
       greatest(sell_end_date, discontinued_date) IS NULL AS is_active
FROM raw_product AS p
LEFT JOIN raw_subcategory AS s USING (product_subcategory_id)
LEFT JOIN raw_category AS c USING (product_category_id)
