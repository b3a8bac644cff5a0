SELECT quality AS rating, count(*) AS review_count, avg(length(text)) AS avg_review_length
FROM documents
JOIN labels USING (doc_id)
GROUP BY ALL
