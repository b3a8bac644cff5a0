SELECT sales_order_id, customer_id, sales_person_id, territory_id,
       COLUMNS('^(order|due|ship)_date$')::DATE,
       online_order_flag AS is_online, sales_order_number, purchase_order_number, account_number,
       sub_total AS subtotal_amount, tax_amt AS tax_amount, freight AS freight_amount,
       total_due AS total_amount, (sub_total + tax_amt + freight)::DECIMAL(21,4) AS computed_total,
       status,
       coalesce(MAP {1: 'in process', 2: 'approved', 3: 'backordered', 4: 'rejected', 5: 'shipped',
                     6: 'cancelled'}[status], 'unknown') AS status_name,
       modified_date AS source_modified_at
FROM raw_order_header
