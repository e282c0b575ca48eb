WITH levels AS (
    SELECT score, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
    FROM {credit_utilisation} GROUP BY score
)
SELECT score, (sum(p) OVER so_far)::BIGINT AS positives, (sum(n) OVER so_far)::BIGINT AS negatives,
       sum(p) OVER so_far / nullif(sum(p) OVER (), 0) AS positive_share,
       sum(n) OVER so_far / nullif(sum(n) OVER (), 0) AS negative_share
FROM levels
WINDOW so_far AS (ORDER BY score)
