WITH links AS {training_neighbours},
scored AS (
    SELECT x.a AS author, y.a AS candidate, count(*) AS common_neighbours,
           count(*) / (1 + x.neighbours + y.neighbours - count(*)) AS jaccard
    FROM links x JOIN links y ON x.b = y.b AND x.a <> y.a
    GROUP BY x.a, y.a, x.neighbours, y.neighbours
)
SELECT author, candidate, row_number() OVER (PARTITION BY author ORDER BY jaccard DESC, candidate)::INTEGER AS place,
       common_neighbours, jaccard
FROM scored ANTI JOIN links ON a = author AND b = candidate
QUALIFY place <= 10
