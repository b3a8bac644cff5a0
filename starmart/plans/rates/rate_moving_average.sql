-- uses: rate_records
SELECT file_name, line_no, currency_code, epoch_seconds, exchange_rate,
       avg(exchange_rate) OVER last_seven AS moving_avg_7
FROM rate_records
WHERE epoch_seconds IS NOT NULL AND currency_code IS NOT NULL
WINDOW last_seven AS (
    PARTITION BY currency_code ORDER BY epoch_seconds, file_name, line_no ROWS 6 PRECEDING
)
