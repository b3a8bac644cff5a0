-- uses: csv_valid_cells
SELECT file_name, line_no,
       try_cast(cells[list_position(names, 'book_id')] AS BIGINT) AS book_id,
       cells[list_position(names, 'title')] AS title,
       cells[list_position(names, 'author')] AS author,
       cells[list_position(names, 'genre')] AS genre,
       try_cast(cells[list_position(names, 'published_year')] AS INTEGER) AS published_year
FROM csv_valid_cells
WHERE folder = 'books'
