SELECT customer_id, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(line_total), 0) AS revenue,
       (((revenue * 1000000)::HUGEINT // greatest(count(line_total), 1))::DECIMAL(30,0) * 0.000001)
           ::DECIMAL(38,2) AS avg_line_value,
       ['Inactive', 'Bronze', 'Silver', 'Gold', 'VIP'][
           1 + (revenue > 0)::INT + (revenue >= 1000)::INT + (revenue >= 2000)::INT + (revenue >= 3000)::INT
       ] AS customer_tier,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM raw_customer
LEFT JOIN raw_order_header USING (customer_id)
LEFT JOIN raw_order_detail USING (sales_order_id)
GROUP BY customer_id
