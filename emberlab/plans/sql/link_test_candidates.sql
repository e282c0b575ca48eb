WITH links AS {training_neighbours},
future AS (
    SELECT author1, author2 FROM {coauthor_edges_load}
    WHERE first_year >= 2014 AND author1 <> author2
      AND author1 IN (SELECT a FROM links) AND author2 IN (SELECT a FROM links)
)
SELECT author1, author2, max(target) AS target
FROM (SELECT *, 1 AS target FROM future UNION ALL SELECT a, b, 0 FROM links WHERE a IN (SELECT author1 FROM future))
GROUP BY author1, author2
