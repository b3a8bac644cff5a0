-- uses: csv_fields, csv_cells
SELECT folder, file_name, position::INTEGER AS position, column_name,
       CASE
           WHEN count(cell) = 0 THEN 'string'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+'))
                AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           WHEN bool_and(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell > '0001')
                AND count(try_cast(cell AS DATE)) = count(cell) THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(cell) AS value_count
FROM (
    SELECT folder, file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM csv_fields WHERE line_no = 1
)
LEFT JOIN (
    SELECT folder, file_name, generate_subscripts(cells, 1) AS position, unnest(cells) AS cell
    FROM csv_cells
) USING (folder, file_name, position)
GROUP BY ALL
