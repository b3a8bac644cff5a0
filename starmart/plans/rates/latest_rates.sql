-- uses: rate_records
SELECT file_name, line_no, quoted_at, currency_code, exchange_rate
FROM rate_records
QUALIFY epoch_seconds = max(epoch_seconds) OVER ()
