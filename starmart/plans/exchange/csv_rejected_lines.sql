-- uses: csv_fields, csv_bad_cells
SELECT folder, file_name, line_no, line_text,
       CASE
           WHEN width IS NULL THEN 'no header'
           WHEN line_text = '' THEN 'empty line'
           WHEN fields IS NULL THEN 'broken quoting'
           WHEN len(fields) <> width THEN 'wrong number of fields'
           ELSE 'bad ' || first_bad
       END AS problem
FROM csv_lines
LEFT JOIN csv_fields USING (folder, file_name, line_no)
LEFT JOIN (
    SELECT folder, file_name, len(fields) AS width FROM csv_fields WHERE line_no = 1
) USING (folder, file_name)
LEFT JOIN (
    SELECT folder, file_name, line_no, arg_min(name, place) AS first_bad FROM csv_bad_cells GROUP BY ALL
) USING (folder, file_name, line_no)
WHERE line_no > 1 AND folder IN ('books', 'members', 'loans', 'rates') AND problem IS NOT NULL
