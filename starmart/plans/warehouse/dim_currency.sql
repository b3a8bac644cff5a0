-- uses: rate_records
SELECT md5(currency_code) AS currency_key, currency_code
FROM (SELECT currency_code FROM rate_records UNION SELECT 'USD')
WHERE currency_code IS NOT NULL
