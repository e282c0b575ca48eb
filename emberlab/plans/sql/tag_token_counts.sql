SELECT pos_tag, lower(token) AS token, count(*) AS token_count FROM tagged_tokens GROUP BY ALL
