WITH samples AS (
    SELECT query_text, ranker, count(*) AS n, avg(clicks) AS mean, var_samp(clicks) AS variance
    FROM {explored_impressions} GROUP BY ALL HAVING n >= 2
)
SELECT query_text, a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
       (a.mean - b.mean) / nullif(sqrt(a.variance / a.n + b.variance / b.n), 0) AS t_value
FROM samples a JOIN samples b USING (query_text)
WHERE a.ranker = 'baseline' AND b.ranker = 'rerank'
