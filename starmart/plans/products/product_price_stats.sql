SELECT product_id, count(*) AS line_count, count(unit_price) AS priced_lines,
       sum(line_total) AS revenue, min(unit_price) AS min_price, max(unit_price) AS max_price,
       max_price - min_price AS price_range, avg(unit_price) AS avg_price,
       stddev_samp(unit_price) AS stddev_price
FROM raw_order_detail
GROUP BY product_id
HAVING revenue > 1000
