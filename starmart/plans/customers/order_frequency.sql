SELECT *, sum(customer_count) OVER (PARTITION BY segment)::BIGINT AS segment_customers
FROM (
    SELECT order_count, count(*) AS customer_count,
           if(order_count > 5, if(order_count > 10, '10+ orders', '6-10 orders'),
              if(order_count > 1, '2-5 orders', '1 order')) AS segment
    FROM (
        SELECT count(*) AS order_count FROM raw_order_header
        WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
    GROUP BY order_count
)
