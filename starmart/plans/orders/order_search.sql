SELECT sales_order_id, order_date, status, purchase_order_number, sales_person_id, total_due
FROM raw_order_header
WHERE year(order_date) IN (2012, 2013)
  AND total_due BETWEEN 100 AND 50000
  AND status IN (1, 2, 5)
  AND (ship_date IS NULL OR ship_date <= due_date)
  AND (purchase_order_number LIKE 'PO-_%5%' OR (sales_person_id IS NULL AND comment IS NOT NULL))
