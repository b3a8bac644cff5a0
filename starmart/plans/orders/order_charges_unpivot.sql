SELECT sales_order_id, charge, amount
FROM raw_order_header UNPIVOT (amount FOR charge IN (sub_total, tax_amt, freight, total_due))
