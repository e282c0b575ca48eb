WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS n FROM {people_ingest}
), dated AS (
    SELECT *, min(n) OVER (PARTITION BY country) AS first_seen FROM numbered
)
SELECT file_name, line_no, name, dense_rank() OVER (ORDER BY first_seen) - 1 AS country_index FROM dated
