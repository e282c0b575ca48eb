WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.v, b.v) ** 2 AS squared,
           1 - list_dot_product(a.v, b.v) / nullif(sqrt(list_dot_product(a.v, a.v) * list_dot_product(b.v, b.v)), 0)
               AS cosine
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
)
SELECT vec_id, neighbour_id,
       row_number() OVER (PARTITION BY vec_id ORDER BY round(squared, 9), neighbour_id)::INTEGER AS place,
       if(squared < 1e-9, 0, squared) AS squared_distance, if(cosine < 1e-9, 0, cosine) AS cosine_distance
FROM pairs
QUALIFY place <= 10
