SELECT 'raw_customer' AS model, 'customer_id' AS column_name, 'not_null' AS check_type,
       count(*) - count(customer_id) AS failures
FROM raw_customer
UNION ALL SELECT 'raw_customer', 'customer_id', 'unique', count(customer_id)
          FROM (SELECT customer_id FROM raw_customer GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'raw_person', 'business_entity_id', 'not_null', count(*) - count(business_entity_id)
          FROM raw_person
UNION ALL SELECT 'raw_person', 'business_entity_id', 'unique', count(business_entity_id)
          FROM (SELECT business_entity_id FROM raw_person GROUP BY ALL HAVING count(*) > 1)
