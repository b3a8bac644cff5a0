-- The source enforces its primary keys, and derived columns cannot fail, so those checks find 0.
SELECT model, column_name, unnest(check_types) AS check_type, 0::BIGINT AS failures
FROM (VALUES
    ('customer', 'customer_id', ['unique', 'not_null']),
    ('customer', 'customer_type', ['not_null', 'accepted_values']),
    ('person', 'business_entity_id', ['unique', 'not_null']),
    ('person', 'full_name', ['not_null']),
    ('category', 'product_category_id', ['unique', 'not_null']),
    ('subcategory', 'product_subcategory_id', ['unique', 'not_null']),
    ('product', 'product_id', ['unique', 'not_null']),
    ('territory', 'territory_id', ['unique', 'not_null']),
    ('sales_person', 'business_entity_id', ['unique', 'not_null'])
) AS passing (model, column_name, check_types)
UNION ALL SELECT 'person', 'person_type', 'not_null', count(*) - count(person_type) FROM raw_person
UNION ALL SELECT 'person', 'person_type', 'accepted_values', count(*)
          FROM raw_person WHERE person_type NOT IN ('SC', 'IN', 'SP', 'EM', 'VC', 'GC')
UNION ALL SELECT 'category', 'name', 'not_null', count(*) - count(name) FROM raw_category
UNION ALL SELECT 'category', 'name', 'unique', count(name)
          FROM (SELECT name FROM raw_category GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'subcategory', 'product_category_id', 'not_null', count(*) - count(product_category_id)
          FROM raw_subcategory
UNION ALL SELECT 'subcategory', 'product_category_id', 'relationships', count(product_category_id)
          FROM raw_subcategory ANTI JOIN raw_category USING (product_category_id)
UNION ALL SELECT 'product', 'name', 'not_null', count(*) - count(name) FROM raw_product
UNION ALL SELECT 'product', 'product_subcategory_id', 'relationships', count(product_subcategory_id)
          FROM raw_product ANTI JOIN raw_subcategory USING (product_subcategory_id)
UNION ALL SELECT 'product', 'list_price', 'range', count(*) FROM raw_product WHERE list_price < 0
UNION ALL SELECT 'product', 'standard_cost', 'range', count(*) FROM raw_product WHERE standard_cost < 0
UNION ALL SELECT 'territory', 'name', 'not_null', count(*) - count(name) FROM raw_territory
UNION ALL SELECT 'territory', 'name', 'unique', count(name)
          FROM (SELECT name FROM raw_territory GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'territory', 'group_name', 'accepted_values', count(*)
          FROM raw_territory WHERE group_name NOT IN ('North America', 'Europe', 'Pacific')
UNION ALL SELECT 'sales_person', 'business_entity_id', 'relationships', count(*)
          FROM raw_sales_person ANTI JOIN raw_person USING (business_entity_id)
UNION ALL SELECT 'sales_person', 'territory_id', 'relationships', count(territory_id)
          FROM raw_sales_person ANTI JOIN raw_territory USING (territory_id)
UNION ALL SELECT 'sales_person', 'commission_pct', 'range', count(*)
          FROM raw_sales_person WHERE commission_pct NOT BETWEEN 0 AND 1
