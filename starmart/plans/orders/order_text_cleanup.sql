-- This engine maps case letter by letter, so the sharp s is expanded by hand.
SELECT sales_order_id, lower(trim(comment, ' ')) AS comment_clean,
       length(comment)::INTEGER AS comment_length, left(comment, 20) AS comment_start,
       regexp_matches(comment, 'ref-[0-9]{4}') AS has_reference,
       translate(upper(replace(purchase_order_number, 'ß', 'ss')), '_', '-') AS po_code,
       if(account_number IS NULL, NULL, split_part(account_number, '-', 2)) AS account_group,
       concat(sales_order_number, '/', purchase_order_number) AS order_label,
       sales_order_number || '/' || purchase_order_number AS strict_label
FROM raw_order_header
