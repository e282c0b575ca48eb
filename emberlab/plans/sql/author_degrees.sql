SELECT a AS author, 2 * count(*) AS degree, count(*) AS neighbours_approx FROM {training_neighbours} GROUP BY a
