WITH RECURSIVE links AS MATERIALIZED {training_neighbours},
ranks(iteration, author, pagerank) AS (
    SELECT DISTINCT 0, a, 1.0::DOUBLE FROM links
    UNION ALL
    SELECT iteration + 1, b, 0.1 + 0.9 * sum(pagerank / neighbours)
    FROM ranks JOIN links ON a = author
    WHERE iteration < 7
    GROUP BY iteration, b
)
SELECT author, pagerank FROM ranks WHERE iteration = 7
