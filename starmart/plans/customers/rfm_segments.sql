SELECT customer_id, recency_days, frequency, spend::DECIMAL(38,2) AS monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY spend, customer_id)::INTEGER AS m_score,
       r_score + f_score + m_score AS rfm_total,
       if(rfm_total < 10, if(rfm_total < 7, 'At Risk', 'Potential'),
          if(rfm_total < 13, 'Loyal', 'Champions')) AS segment
FROM (
    SELECT customer_id, count(*) AS frequency, coalesce(sum(total_due), 0) AS spend,
           (max(max(order_date)) OVER ()::DATE - max(order_date)::DATE)::INTEGER AS recency_days
    FROM raw_order_header
    WHERE order_date IS NOT NULL
    GROUP BY customer_id
)
WHERE customer_id IS NOT NULL
