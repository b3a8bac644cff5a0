-- The columns of revenue_forecast that are observed, not predicted.
SELECT make_date(2014, season, 1) AS month,
       coalesce(sum(total_due) FILTER (year(order_date) = 2014), 0) AS actual_revenue,
       coalesce(sum(total_due) FILTER (year(order_date) = 2013), 0) AS baseline_revenue
FROM generate_series(1, 12) AS seasons (season)
LEFT JOIN raw_order_header ON month(order_date) = season
GROUP BY season
