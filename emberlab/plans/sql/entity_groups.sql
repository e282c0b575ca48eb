WITH marked AS (
    SELECT *, coalesce(ner_tag <> 'O' AND ner_tag = lag(ner_tag) OVER text_order, false) AS continues
    FROM tagged_tokens
    WINDOW text_order AS (PARTITION BY text_id ORDER BY sentence_no, token_no)
), runs AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY text_id ORDER BY sentence_no, token_no) AS run FROM marked
)
SELECT text_id, min(sentence_no) AS sentence_no, first(token_no ORDER BY sentence_no, token_no) AS token_no,
       coalesce(min(ner_tag), 'O') AS ner_tag, count(*)::INTEGER AS token_count,
       string_agg(coalesce(lemma, token), ' ' ORDER BY sentence_no, token_no) AS phrase
FROM runs
GROUP BY text_id, run
