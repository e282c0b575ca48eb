WITH counts AS (
    SELECT * FROM {document_token_counts} WHERE token NOT IN {stop_words}
), vocabulary AS (
    SELECT token, ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY token HAVING count(*) >= 2
), texts AS (
    SELECT false AS is_query, doc_id AS id, token, tf FROM counts
    UNION ALL
    SELECT true, item_id, token, count(*)
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]{3,}')) AS token FROM benchmark)
    GROUP BY item_id, token
), raw AS (
    SELECT is_query, id, token, (1 + ln(tf)) * idf AS w FROM texts JOIN vocabulary USING (token) WHERE idf > 0
), unit AS (
    SELECT is_query, id, token, w / sqrt(sum(w * w) OVER (PARTITION BY is_query, id)) AS weight FROM raw
)
SELECT q.id AS item_id, d.id AS doc_id, sum(q.weight * d.weight) AS score
FROM unit q JOIN unit d USING (token)
WHERE q.is_query AND NOT d.is_query
GROUP BY q.id, d.id
HAVING score >= 0.2
