SELECT sales_order_id, row_number() OVER in_time AS row_num, total_due,
       sum(total_due) OVER in_time AS running_total,
       (((sum(total_due) OVER last_three * 10000)::HUGEINT // nullif(count(total_due) OVER last_three, 0))
           ::DECIMAL(30,0) * 0.0001)::DECIMAL(38,2) AS moving_avg_3,
       lag(total_due) OVER in_time AS previous_amount,
       lead(total_due) OVER in_time AS next_amount,
       total_due - previous_amount AS difference_from_previous
FROM raw_order_header
WINDOW in_time AS (ORDER BY order_date NULLS LAST, sales_order_id),
       last_three AS (in_time ROWS 2 PRECEDING)
