-- uses: csv_fields
-- Each later line that is as wide as its file's header, beside that header's names.
SELECT body.folder, body.file_name, body.line_no, head.fields AS names,
       [nullif(field, '') FOR field IN body.fields] AS cells
FROM csv_fields AS body
JOIN csv_fields AS head USING (folder, file_name)
WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields)
