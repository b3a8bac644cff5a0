SELECT md5(day::VARCHAR) AS date_key, day AS date_actual, year(day)::INTEGER AS year,
       quarter(day)::INTEGER AS quarter, month(day)::INTEGER AS month, monthname(day) AS month_name,
       dayofmonth(day)::INTEGER AS day_of_month, dayofweek(day)::INTEGER AS day_of_week,
       dayname(day) AS day_name, weekofyear(day)::INTEGER AS iso_week, isodow(day) > 5 AS is_weekend,
       quarter(day) <> quarter(day - 1) AS is_quarter_start, month(day) <> month(day + 1) AS is_month_end,
       count(sales_order_id) AS order_count, coalesce(sum(total_due), 0) AS revenue
FROM (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM raw_order_header
)
LEFT JOIN raw_order_header ON order_date::DATE = day
GROUP BY day
