WITH past AS (
    SELECT * FROM {coauthor_edges_load} WHERE first_year <= 2013 AND author1 <> author2
)
SELECT a, b, min(first_year) AS first_year, count(*) OVER (PARTITION BY a) AS neighbours
FROM (SELECT author1 AS a, author2 AS b, first_year FROM past UNION ALL SELECT author2, author1, first_year FROM past)
GROUP BY a, b
