-- The columns of constrained_line_append that neither the clock nor chance decides.
SELECT update_id, sales_order_id, sales_order_detail_id,
       CASE
           WHEN u.product_id IS NULL THEN 'not_null'
           WHEN u.order_qty <= 0 THEN 'check'
           WHEN d.sales_order_id IS NOT NULL THEN 'duplicate_key'
           WHEN update_id > min(update_id)
                FILTER (u.product_id IS NOT NULL AND coalesce(u.order_qty, 1) > 0)
                OVER (PARTITION BY sales_order_id, sales_order_detail_id) THEN 'duplicate_key'
           ELSE 'inserted'
       END AS outcome,
       if(outcome = 'inserted', 1, NULL)::BIGINT AS special_offer_id
FROM (SELECT DISTINCT * FROM order_detail_updates) AS u
LEFT JOIN raw_order_detail AS d USING (sales_order_id, sales_order_detail_id)
