SELECT run_id, feature, if(isfinite(value), value, 0) AS value
FROM (SELECT run_id, COLUMNS('^(size_|cpu_count|cpu_mhz|cache_|bench_)')::DOUBLE FROM machine_runs)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE run_id)))
