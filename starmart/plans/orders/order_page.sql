SELECT row_number() OVER (
           ORDER BY status NULLS LAST, ship_date DESC NULLS LAST, total_due DESC NULLS LAST, sales_order_id
       ) AS position,
       sales_order_id, status, ship_date, total_due
FROM raw_order_header
QUALIFY position BETWEEN 201 AND 250
