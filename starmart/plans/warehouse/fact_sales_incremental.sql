-- A delivery's rows count if they are newer than everything with a header that came before it.
WITH versions AS (
    SELECT v.*, h.sales_order_number
    FROM (FROM raw_order_detail UNION ALL BY NAME FROM order_detail_updates) AS v
    JOIN raw_order_header AS h USING (sales_order_id)
), marks AS (
    SELECT extract_no, max(max(modified_date)) OVER (
        ORDER BY extract_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stored_until
    FROM versions
    GROUP BY extract_no
)
SELECT DISTINCT ON (sales_order_id, sales_order_detail_id)
       sales_order_id, sales_order_detail_id, sales_order_number, order_qty, unit_price,
       (unit_price * order_qty)::DECIMAL(25,4) AS gross_amount, line_total AS net_amount,
       modified_date AS modified_at
FROM versions
LEFT JOIN marks USING (extract_no)
WHERE extract_no IS NULL OR modified_date > coalesce(stored_until, '-infinity')
ORDER BY modified_date DESC NULLS LAST, update_id DESC
