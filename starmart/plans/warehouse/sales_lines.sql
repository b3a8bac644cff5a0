-- The order lines that have a header, with the header's columns.
SELECT d.*, h.* EXCLUDE (sales_order_id, modified_date)
FROM raw_order_detail AS d
JOIN raw_order_header AS h USING (sales_order_id)
