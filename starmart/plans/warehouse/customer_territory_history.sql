-- uses: stream_customer_history
SELECT customer_id, valid_from, valid_to, territory_id, valid_to IS NULL AS is_current,
       md5(customer_id::VARCHAR) AS customer_key,
       md5(customer_key || md5(valid_from::VARCHAR)) AS version_key
FROM stream_customer_history
