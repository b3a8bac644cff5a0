SELECT binding, sales_order_id, order_date, total_due, comment
FROM (VALUES (1, 'it''s', DATE '2012-01-01', 0), (2, 'C:\notes', DATE '2011-01-01', 100.50),
             (3, '10%', DATE '2011-07-01', 20), (4, 'x'' OR ''1''=''1', DATE '2011-01-01', 0),
             (5, NULL, DATE '2011-01-01', 0)) AS searches (binding, text, first_day, least_total)
JOIN raw_order_header ON strpos(comment, text) > 0 AND order_date::DATE >= first_day AND total_due >= least_total
