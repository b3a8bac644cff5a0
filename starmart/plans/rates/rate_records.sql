-- uses: csv_valid_cells
SELECT file_name, line_no,
       try_cast(cells[list_position(names, 'currency_rate_id')] AS BIGINT) AS currency_rate_id,
       try_cast(cells[list_position(names, 'timestamp')] AS BIGINT) AS epoch_seconds,
       cells[list_position(names, 'currency_code')] AS currency_code,
       try_cast(cells[list_position(names, 'exchange_rate')] AS DOUBLE) AS exchange_rate,
       try(make_timestamp(epoch_seconds * 1000000)) AS quoted_at
FROM csv_valid_cells
WHERE folder = 'rates'
