-- uses: raw_full_reload
SELECT table_name, newest_modified,
       date_diff('microsecond', newest_modified, TIMESTAMP '2015-01-01 12:00:00') / 3.6e9 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM raw_full_reload
