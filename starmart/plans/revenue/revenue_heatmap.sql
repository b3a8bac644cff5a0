SELECT year(order_date)::INTEGER AS year,
       round(sum(total_due) FILTER (month(order_date) = 1)) AS m01,
       round(sum(total_due) FILTER (month(order_date) = 2)) AS m02,
       round(sum(total_due) FILTER (month(order_date) = 3)) AS m03,
       round(sum(total_due) FILTER (month(order_date) = 4)) AS m04,
       round(sum(total_due) FILTER (month(order_date) = 5)) AS m05,
       round(sum(total_due) FILTER (month(order_date) = 6)) AS m06,
       round(sum(total_due) FILTER (month(order_date) = 7)) AS m07,
       round(sum(total_due) FILTER (month(order_date) = 8)) AS m08,
       round(sum(total_due) FILTER (month(order_date) = 9)) AS m09,
       round(sum(total_due) FILTER (month(order_date) = 10)) AS m10,
       round(sum(total_due) FILTER (month(order_date) = 11)) AS m11,
       round(sum(total_due) FILTER (month(order_date) = 12)) AS m12
FROM raw_order_header
WHERE order_date IS NOT NULL
GROUP BY ALL
