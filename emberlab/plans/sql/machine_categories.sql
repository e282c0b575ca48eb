SELECT run_id, column_name, value
FROM machine_runs UNPIVOT INCLUDE NULLS (value FOR column_name IN (mem_type, os_name, cpu_model, cpu_arch))
