-- uses: person_names
SELECT md5(business_entity_id::VARCHAR) AS sales_person_key, business_entity_id AS sales_person_id,
       full_name AS sales_person_name, territory_id, sales_quota, commission_pct, sales_ytd,
       sales_last_year
FROM raw_sales_person
LEFT JOIN person_names ON person_id = business_entity_id
