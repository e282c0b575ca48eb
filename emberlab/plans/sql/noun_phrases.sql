WITH classed AS (
    SELECT *, CASE WHEN pos_tag = 'JJ' THEN 'a' WHEN pos_tag IN ('NN', 'NNS', 'NNP') THEN 'n' ELSE '-' END AS class
    FROM tagged_tokens
), marked AS (
    SELECT *, lag(class, 1, '-') OVER text_order || class IN ('aa', 'an', 'nn') AS continues
    FROM classed
    WINDOW text_order AS (PARTITION BY text_id ORDER BY sentence_no, token_no)
), runs AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY text_id ORDER BY sentence_no, token_no) AS run FROM marked
)
SELECT text_id, min(sentence_no) AS sentence_no, first(token_no ORDER BY sentence_no, token_no) AS token_no,
       count(*)::INTEGER AS token_count,
       string_agg(coalesce(lemma, token), '_' ORDER BY sentence_no, token_no) AS phrase
FROM runs
GROUP BY text_id, run
HAVING bool_or(class = 'n')
