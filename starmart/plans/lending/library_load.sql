-- uses: csv_valid_cells
SELECT file_name, line_no,
       try_cast(cells[list_position(names, 'loan_id')] AS BIGINT) AS loan_id,
       try_cast(cells[list_position(names, 'book_id')] AS BIGINT) AS book_id,
       try_cast(cells[list_position(names, 'member_id')] AS BIGINT) AS member_id,
       try_cast(cells[list_position(names, 'loaned_at')] AS DATE) AS loaned_at,
       try_cast(cells[list_position(names, 'returned_at')] AS DATE) AS returned_at,
       date_diff('day', loaned_at, returned_at)::INTEGER AS days_borrowed,
       returned_at IS NULL AS is_open
FROM csv_valid_cells
WHERE folder = 'loans'
