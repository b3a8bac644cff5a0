-- uses: rate_records
SELECT sales_order_id, order_date, quoted_at, exchange_rate,
       total_due::DOUBLE * exchange_rate AS converted_total
FROM (SELECT * FROM raw_order_header WHERE order_date IS NOT NULL) AS o
ASOF JOIN (
    SELECT DISTINCT ON (quoted_at) quoted_at, exchange_rate
    FROM rate_records
    WHERE currency_code = 'VRK' AND quoted_at IS NOT NULL
    ORDER BY quoted_at, file_name DESC, line_no DESC
) AS q ON o.order_date >= q.quoted_at
