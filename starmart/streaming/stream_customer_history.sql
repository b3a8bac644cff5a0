-- Within a run, a row's rank among all of the customer's rows and among those of its territory
-- rise together, so their difference names the run.
SELECT customer_id, min(extracted_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       max(extracted_at) AS last_seen_at, territory_id
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY extracted_at)
              - dense_rank() OVER (PARTITION BY customer_id, territory_id ORDER BY extracted_at) AS run
    FROM customer_extracts
)
GROUP BY customer_id, territory_id, run
