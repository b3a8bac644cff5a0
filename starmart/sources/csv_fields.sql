-- The unquoted fields of every non-empty line whose quoting is sound.
SELECT folder, file_name, line_no,
       [CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-3], '""', '"') ELSE piece[1:-2] END
        FOR piece IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] AS fields
FROM csv_lines
WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
