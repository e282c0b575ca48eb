SELECT doc_id, token, tf, tf * (ln(1000000) - ln(greatest(count(*) OVER (PARTITION BY token), 100))) AS weight
FROM {document_token_counts}
