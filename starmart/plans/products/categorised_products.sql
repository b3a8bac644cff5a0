SELECT product_id, p.name AS product_name, list_price, s.name AS subcategory_name,
       c.name AS category_name
FROM raw_product AS p
JOIN raw_subcategory AS s USING (product_subcategory_id)
JOIN raw_category AS c USING (product_category_id)
