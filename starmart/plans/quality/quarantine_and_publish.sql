WITH person AS (
    SELECT business_entity_id AS id, 'own' AS cause FROM raw_person
    WHERE coalesce(person_type, '') NOT IN ('SC', 'IN', 'SP', 'EM', 'VC', 'GC')
), category AS (
    SELECT product_category_id AS id, 'own' AS cause FROM raw_category
    QUALIFY name IS NULL OR count(*) OVER (PARTITION BY name) > 1
), territory AS (
    SELECT territory_id AS id, 'own' AS cause FROM raw_territory
    QUALIFY name IS NULL OR count(*) OVER (PARTITION BY name) > 1
         OR group_name NOT IN ('North America', 'Europe', 'Pacific')
), subcategory AS (
    SELECT product_subcategory_id AS id,
           CASE WHEN product_category_id IS NULL
                  OR product_category_id NOT IN (SELECT product_category_id FROM raw_category) THEN 'own'
                WHEN product_category_id IN (SELECT id FROM category) THEN 'inherited' END AS cause
    FROM raw_subcategory
), product AS (
    SELECT product_id AS id,
           CASE WHEN name IS NULL OR list_price < 0 OR standard_cost < 0 OR product_subcategory_id IS NOT NULL
                 AND product_subcategory_id NOT IN (SELECT product_subcategory_id FROM raw_subcategory) THEN 'own'
                WHEN product_subcategory_id IN (SELECT id FROM subcategory WHERE cause NOTNULL) THEN 'inherited' END AS cause
    FROM raw_product
), rep AS (
    SELECT business_entity_id AS id,
           CASE WHEN business_entity_id NOT IN (SELECT business_entity_id FROM raw_person)
                  OR territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM raw_territory)
                  OR commission_pct NOT BETWEEN 0 AND 1 THEN 'own'
                WHEN business_entity_id IN (SELECT id FROM person)
                  OR territory_id IN (SELECT id FROM territory) THEN 'inherited' END AS cause
    FROM raw_sales_person
), line AS (
    SELECT sales_order_id, sales_order_detail_id,
           CASE WHEN count(*) OVER (PARTITION BY sales_order_detail_id) > 1
                  OR product_id IS NULL OR order_qty IS NULL OR line_total IS NULL
                  OR sales_order_id NOT IN (SELECT sales_order_id FROM raw_order_header)
                  OR product_id NOT IN (SELECT product_id FROM raw_product)
                  OR order_qty <= 0 OR unit_price < 0 OR line_total < 0 THEN 'own'
                WHEN product_id IN (SELECT id FROM product WHERE cause NOTNULL) THEN 'inherited' END AS cause
    FROM raw_order_detail
), header AS (
    SELECT sales_order_id AS id,
           CASE WHEN order_date IS NULL OR customer_id IS NULL OR year(order_date) NOT BETWEEN 2010 AND 2030
                  OR customer_id NOT IN (SELECT customer_id FROM raw_customer)
                  OR territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM raw_territory)
                  OR sales_person_id IS NOT NULL AND sales_person_id NOT IN (SELECT id FROM rep)
                  OR total_due < 0 OR abs(sub_total - lines_sum) > 0.01 THEN 'own'
                WHEN territory_id IN (SELECT id FROM territory)
                  OR sales_person_id IN (SELECT id FROM rep WHERE cause NOTNULL)
                  OR sales_order_id IN (SELECT sales_order_id FROM line WHERE cause NOTNULL) THEN 'inherited' END AS cause
    FROM raw_order_header
    LEFT JOIN (SELECT sales_order_id, sum(line_total) AS lines_sum FROM raw_order_detail GROUP BY 1) USING (sales_order_id)
)
FROM (
    SELECT 'raw_order_detail' AS table_name, sales_order_id AS record_id, sales_order_detail_id AS line_id,
           coalesce(line.cause, if(header.cause NOTNULL, 'inherited', NULL)) AS cause
    FROM line LEFT JOIN header ON id = sales_order_id
    UNION ALL SELECT 'raw_order_header', id, NULL, cause FROM header
    UNION ALL SELECT 'raw_sales_person', id, NULL, cause FROM rep
    UNION ALL SELECT 'raw_product', id, NULL, cause FROM product
    UNION ALL SELECT 'raw_subcategory', id, NULL, cause FROM subcategory
    UNION ALL SELECT 'raw_territory', id, NULL, cause FROM territory
    UNION ALL SELECT 'raw_category', id, NULL, cause FROM category
    UNION ALL SELECT 'raw_person', id, NULL, cause FROM person
)
WHERE cause NOTNULL
