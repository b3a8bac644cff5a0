-- uses: csv_cells, csv_bad_cells
SELECT * FROM csv_cells ANTI JOIN csv_bad_cells USING (folder, file_name, line_no)
