SELECT sales_order_id, sales_order_detail_id, carrier_tracking_number AS tracking_number, order_qty,
       product_id, if(order_qty >= 5, unit_price * 0.9, unit_price)::DECIMAL(19,4) AS unit_price,
       line_total, order_qty IS DISTINCT FROM 0 AS is_active
FROM raw_order_detail
WHERE (order_qty < 0 OR line_total < 0) IS NOT TRUE
