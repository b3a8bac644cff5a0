SELECT DISTINCT ON (sales_order_id, sales_order_detail_id)
       sales_order_id, sales_order_detail_id, product_id, order_qty, unit_price, line_total,
       modified_date, update_id
FROM (FROM raw_order_detail UNION ALL BY NAME FROM order_detail_updates)
ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST
