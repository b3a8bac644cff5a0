-- uses: member_records, library_load
SELECT m.member_id, m.full_name, m.membership_tier, m.joined_at,
       count(l.line_no) AS loan_count,
       count(l.line_no) - count(l.returned_at) AS open_loans,
       avg(l.days_borrowed) AS avg_days_borrowed,
       max(l.loaned_at) AS last_loaned_at
FROM member_records AS m
LEFT JOIN library_load AS l USING (member_id)
GROUP BY m.file_name, m.line_no, 1, 2, 3, 4
