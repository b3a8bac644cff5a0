-- uses: csv_valid_cells
SELECT file_name, line_no,
       try_cast(cells[list_position(names, 'member_id')] AS BIGINT) AS member_id,
       cells[list_position(names, 'full_name')] AS full_name,
       cells[list_position(names, 'membership_tier')] AS membership_tier,
       try_cast(cells[list_position(names, 'joined_at')] AS DATE) AS joined_at
FROM csv_valid_cells
WHERE folder = 'members'
