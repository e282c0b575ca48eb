SELECT pos_tag, row_number() OVER (ORDER BY sum(n) DESC, pos_tag NULLS LAST)::INTEGER AS place,
       sum(n)::BIGINT AS token_count, count(*) AS distinct_tokens, sum(n * length(token)) / sum(n) AS mean_length,
       list(token ORDER BY length(token) DESC, token)[:10] AS longest,
       list(token ORDER BY length(token), token)[:10] AS shortest
FROM {tag_token_counts} counts(pos_tag, token, n)
GROUP BY pos_tag
