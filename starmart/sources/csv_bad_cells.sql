-- uses: csv_cells
-- The cells that are not of their column's declared type.
SELECT folder, file_name, line_no, name, place
FROM (
    SELECT *, cells[list_position(names, name)] AS cell
    FROM csv_cells
    JOIN (VALUES
        ('books', 1, 'book_id', 'bigint'), ('books', 5, 'published_year', 'int'),
        ('members', 1, 'member_id', 'bigint'), ('members', 3, 'joined_at', 'date'),
        ('loans', 1, 'loan_id', 'bigint'), ('loans', 2, 'book_id', 'bigint'),
        ('loans', 3, 'member_id', 'bigint'), ('loans', 4, 'loaned_at', 'date'),
        ('loans', 5, 'returned_at', 'date'),
        ('rates', 1, 'currency_rate_id', 'bigint'), ('rates', 2, 'timestamp', 'bigint'),
        ('rates', 4, 'exchange_rate', 'double')
    ) AS declared (folder, place, name, kind) USING (folder)
)
WHERE cell IS NOT NULL AND NOT CASE kind
    WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
    WHEN 'int' THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INTEGER) IS NOT NULL
    WHEN 'double' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
    ELSE regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND coalesce(try_cast(cell AS DATE) >= DATE '0001-01-01', false)
END
