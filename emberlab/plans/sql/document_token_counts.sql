SELECT doc_id, token, count(*) AS tf
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]{3,}')) AS token FROM documents)
GROUP BY doc_id, token
