SELECT sales_order_id, order_date, ship_date, status, online_order_flag, purchase_order_number,
       customer_id, total_due, comment
FROM raw_order_header
