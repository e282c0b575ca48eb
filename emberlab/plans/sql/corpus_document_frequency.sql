SELECT token, count(*) AS df FROM {document_token_counts} GROUP BY token HAVING df >= 100
