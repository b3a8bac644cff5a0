SELECT sales_order_id,
       coalesce(md5(order_date::DATE::VARCHAR), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS date_key,
       coalesce(md5(customer_id::VARCHAR), 'f14cc5cdce0420f4a5a6b6d9d7b85f39') AS customer_key,
       md5(territory_id::VARCHAR) AS territory_key,
       md5(sales_person_id::VARCHAR) AS sales_person_key,
       sub_total AS subtotal_amount, tax_amt AS tax_amount, freight AS freight_amount,
       total_due AS total_amount,
       count(sales_order_detail_id) AS line_count,
       coalesce(sum(order_qty), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0) AS net_amount
FROM raw_order_header
LEFT JOIN raw_order_detail USING (sales_order_id)
GROUP BY ALL
