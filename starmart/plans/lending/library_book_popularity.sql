-- uses: book_records, library_load
SELECT b.book_id, b.title, b.author, b.genre, b.published_year,
       count(l.line_no) AS loan_count,
       count(DISTINCT l.member_id) AS unique_borrowers,
       count(l.line_no) - count(l.returned_at) AS open_loans,
       coalesce(sum(l.days_borrowed), 0)::BIGINT AS total_days_borrowed,
       avg(l.days_borrowed) AS avg_days_borrowed,
       max(l.loaned_at) AS last_loaned_at
FROM book_records AS b
LEFT JOIN library_load AS l USING (book_id)
GROUP BY b.file_name, b.line_no, 1, 2, 3, 4, 5
