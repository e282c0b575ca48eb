SELECT text_id, sentence_no, string_agg(lower(lemma), ' ' ORDER BY token_no) AS lemmas
FROM tagged_tokens
WHERE regexp_matches(token, '^[\p{L}\p{Nd}]') AND length(lemma) > 2
  AND token NOT IN {stop_words} AND lemma NOT IN {stop_words}
GROUP BY text_id, sentence_no
