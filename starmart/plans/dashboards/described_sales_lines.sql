-- uses: sales_lines, dim_product, dim_sales_territory, dim_customer, dim_sales_person
SELECT l.*, product_name, category_name, territory_name, region_group, customer_type, customer_name,
       sales_person_name
FROM sales_lines AS l
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_sales_territory USING (territory_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_sales_person USING (sales_person_id)
