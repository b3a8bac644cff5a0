WITH RECURSIVE offers AS (
    SELECT DISTINCT customer_id, extracted_at, person_id, dense_rank() OVER (ORDER BY extracted_at) AS run
    FROM customer_extracts
), register (run, customers, persons) AS (
    SELECT 1::BIGINT, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT run + 1, customers || coalesce(list(winner) FILTER (winner IS NOT NULL), []),
           persons || coalesce(list(person_id) FILTER (winner IS NOT NULL), [])
    FROM (
        SELECT run, customers, persons, person_id,
               min(customer_id) FILTER (NOT contains(customers, customer_id) AND NOT contains(persons, person_id)) AS winner
        FROM register JOIN offers USING (run)
        GROUP BY run, customers, persons, person_id
    )
    GROUP BY run, customers, persons
)
SELECT customer_id, extracted_at, person_id,
       CASE WHEN person_id IS NULL THEN 'not_null'
            WHEN contains(earlier.customers, customer_id) THEN 'duplicate_key'
            WHEN contains(later.customers, customer_id) THEN 'inserted'
            ELSE 'not_unique' END AS outcome
FROM offers
JOIN register AS earlier ON earlier.run = offers.run
JOIN register AS later ON later.run = offers.run + 1
