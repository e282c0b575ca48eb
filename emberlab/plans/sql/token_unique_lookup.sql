SELECT token, count(*) AS entry_count, count(*) = 1 AS is_unique, if(count(*) = 1, min(pos_tag), NULL) AS pos_tag
FROM (SELECT DISTINCT token, pos_tag FROM tagged_tokens)
GROUP BY token
