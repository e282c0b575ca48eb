WITH cells AS {machine_measurements},
training AS (
    SELECT run_id FROM machine_runs QUALIFY row_number() OVER (ORDER BY run_id) <= 7 * count(*) OVER () // 10
), fitted AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS low, max(value) AS high
    FROM cells SEMI JOIN training USING (run_id)
    GROUP BY feature
)
SELECT run_id, feature, if(sd >= 0.001, (value - mean) / sd, value) AS standardised,
       (value - low) / nullif(high - low, 0) AS min_max
FROM cells LEFT JOIN fitted USING (feature)
