SELECT column_name, figures.n AS row_count, figures.n - figures.filled AS null_count,
       figures.different AS distinct_count, figures.filled - figures.different AS duplicate_count,
       if(column_name LIKE '%_date', figures.low[:19], figures.low) AS min_value,
       if(column_name LIKE '%_date', figures.high[:19], figures.high) AS max_value
FROM (
    UNPIVOT (
        SELECT {n: count(*), filled: count(COLUMNS(*)), different: count(DISTINCT COLUMNS(*)),
                low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR}
        FROM raw_order_header
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
