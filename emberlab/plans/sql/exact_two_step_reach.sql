WITH links AS (SELECT a AS author, b AS other FROM {training_neighbours}),
near AS (
    SELECT author, other, true AS is_neighbour FROM links
    UNION ALL
    SELECT one.author, two.other, false FROM links one JOIN links two ON one.other = two.author
)
SELECT author, count_if(is_neighbour)::BIGINT AS neighbours, count(DISTINCT other) AS reach
FROM near WHERE author <> other GROUP BY author
