WITH named AS (
    SELECT run_id, column_name, coalesce(value, 'null') AS category FROM {machine_categories}
), cells AS (
    SELECT * FROM {machine_measurements}
    UNION ALL SELECT run_id, 'mem_freq', try_cast(mem_freq AS DOUBLE) FROM machine_runs
    UNION ALL SELECT run_id, 'mem_trfc', try_cast(mem_trfc AS DOUBLE) FROM machine_runs
    UNION ALL
    SELECT run_id,
           column_name || '=' || if(count(*) OVER (PARTITION BY column_name, category) >= 50, category, 'OTHER'), 1
    FROM named
)
SELECT * FROM cells WHERE isfinite(value) AND value <> 0
