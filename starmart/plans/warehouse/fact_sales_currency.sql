-- uses: sales_lines, rate_records
SELECT sales_order_id, sales_order_detail_id, md5(code) AS currency_key, code AS currency_code,
       rate AS exchange_rate, line_total AS net_amount
FROM (
    SELECT *, if(currency_rate_id IS NULL, 'USD', currency_code) AS code,
           if(currency_rate_id IS NULL, 1, exchange_rate) AS rate
    FROM sales_lines
    LEFT JOIN (
        SELECT DISTINCT ON (currency_rate_id) * FROM rate_records ORDER BY file_name, line_no
    ) USING (currency_rate_id)
)
