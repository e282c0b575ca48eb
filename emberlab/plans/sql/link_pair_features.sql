WITH links AS {training_neighbours},
ranks AS {author_pagerank},
shared AS (
    SELECT author1, author2, target, x.neighbours AS n1, y.neighbours AS n2, count(*) AS common
    FROM {link_test_candidates} JOIN links x ON x.a = author1 JOIN links y ON y.a = author2 AND y.b = x.b
    GROUP BY ALL
)
SELECT author1, author2, target, common AS common_neighbours, n1 AS author1_neighbours,
       common / (1 + n1 + n2 - common) AS jaccard,
       p.pagerank * q.pagerank AS pagerank_product,
       greatest(p.pagerank, q.pagerank) AS pagerank_max, least(p.pagerank, q.pagerank) AS pagerank_min,
       4 * n1 * n2 AS degree_product, 2 * greatest(n1, n2) AS degree_max, 2 * least(n1, n2) AS degree_min,
       true AS same_component
FROM shared JOIN ranks p ON p.author = author1 JOIN ranks q ON q.author = author2
