WITH today AS (
    SELECT customer_id, person_id, store_id, territory_id, account_number FROM raw_customer
), latest AS (
    SELECT customer_id, person_id, store_id, territory_id, account_number
    FROM customer_extracts
    QUALIFY extracted_at = max(extracted_at) OVER ()
)
SELECT 'current' AS side, *, count(*) AS surplus FROM (FROM today EXCEPT ALL FROM latest) GROUP BY ALL
UNION ALL
SELECT 'extract', *, count(*) FROM (FROM latest EXCEPT ALL FROM today) GROUP BY ALL
