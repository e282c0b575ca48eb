SELECT column_name, value, count(*) AS row_count, count(*) OVER (PARTITION BY column_name) AS distinct_values,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INTEGER AS place
FROM {machine_categories}
GROUP BY column_name, value
