-- uses: described_sales_lines
WITH facts AS (
    FROM described_sales_lines WHERE order_date::DATE BETWEEN '2011-07-01' AND '2014-06-30'
)
SELECT sales_order_id, order_date::DATE AS order_date, sum(line_total) AS net_amount,
       count(*) AS line_count, customer_name, sales_person_name, territory_name
FROM facts
WHERE sales_person_name = (
    SELECT sales_person_name
    FROM facts
    WHERE sales_person_name <> '' AND line_total IS NOT NULL
    GROUP BY sales_person_name
    ORDER BY sum(line_total) DESC, sales_person_name
    LIMIT 1
)
GROUP BY ALL
