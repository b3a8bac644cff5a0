SELECT if(unit_price < 200, if(unit_price < 50, 'Budget', 'Mid-range'),
          if(unit_price < 1000, 'Premium', 'Luxury')) AS price_segment,
       count(*) AS transactions, sum(order_qty)::BIGINT AS units,
       sum(line_total)::DECIMAL(38,2) AS revenue
FROM raw_order_detail
GROUP BY ALL
