SELECT business_entity_id AS person_id, first_name, last_name, email_promotion,
       coalesce(array_to_string(
           [trim(part, ' ') FOR part IN [first_name, middle_name, last_name] IF trim(part, ' ') <> ''],
           ' '
       ), '') AS full_name
FROM raw_person
