WITH RECURSIVE reached (person_id, parent_id, level, root_id) AS (
    SELECT business_entity_id, parent_id, 1, business_entity_id FROM raw_person WHERE parent_id IS NULL
    UNION ALL
    SELECT child.business_entity_id, child.parent_id, level + 1, root_id
    FROM reached JOIN raw_person AS child ON child.parent_id = reached.person_id
)
FROM reached
