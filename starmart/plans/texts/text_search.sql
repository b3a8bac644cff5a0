SELECT doc_id, lang, source,
       coalesce(regexp_matches(text, '[Dd][Aa][Tt][Aa]'), false) AS in_text,
       coalesce(regexp_matches(source, '[Ss][Rr][Cc]7'), false) AS in_source
FROM documents
WHERE in_text OR in_source
