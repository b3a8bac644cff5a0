-- uses: book_records, member_records, library_load
WITH key_columns (model, column_name, ids) AS (
    SELECT 'books', 'book_id', list(book_id) FROM book_records
    UNION ALL SELECT 'book_popularity', 'book_id', list(book_id) FROM book_records
    UNION ALL SELECT 'members', 'member_id', list(member_id) FROM member_records
    UNION ALL SELECT 'member_activity', 'member_id', list(member_id) FROM member_records
    UNION ALL SELECT 'loans', 'loan_id', list(loan_id) FROM library_load
), uses AS (
    SELECT model, id, count(*) AS n FROM (SELECT model, unnest(ids) AS id FROM key_columns) GROUP BY ALL
)
SELECT model, column_name, 'unique' AS check_type, count(id) FILTER (n > 1) AS failures
FROM key_columns LEFT JOIN uses USING (model) GROUP BY ALL
UNION ALL
SELECT model, column_name, 'not_null', coalesce(max(n) FILTER (id IS NULL), 0)
FROM key_columns LEFT JOIN uses USING (model) GROUP BY ALL
UNION ALL SELECT 'loans', 'book_id', 'not_null', count(*) - count(book_id) FROM library_load
UNION ALL SELECT 'loans', 'member_id', 'not_null', count(*) - count(member_id) FROM library_load
UNION ALL SELECT 'loans', 'book_id', 'relationships', count(book_id)
          FROM library_load ANTI JOIN book_records USING (book_id)
UNION ALL SELECT 'loans', 'member_id', 'relationships', count(member_id)
          FROM library_load ANTI JOIN member_records USING (member_id)
