SELECT a AS src_author, b AS dst_author, first_year,
       dense_rank() OVER (ORDER BY a) - 1 AS src_id, dense_rank() OVER (ORDER BY b) - 1 AS dst_id
FROM {training_neighbours}
