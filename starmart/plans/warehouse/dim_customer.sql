-- uses: person_names
SELECT md5(customer_id::VARCHAR) AS customer_key, customer_id,
       if(c.person_id IS NULL, if(store_id IS NULL, 'unknown', 'store'), 'individual') AS customer_type,
       full_name AS customer_name, first_name, last_name, email_promotion, territory_id, store_id
FROM raw_customer AS c
LEFT JOIN person_names USING (person_id)
