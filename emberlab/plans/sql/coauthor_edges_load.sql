WITH parsed AS (
    SELECT try_cast(raw_line AS JSON) AS j FROM coauthor_lines
), typed AS (
    SELECT j ->> 0 AS author1, j ->> 1 AS author2, try_cast(j ->> 2 AS INTEGER) AS year
    FROM parsed
    WHERE json_array_length(j) = 3 AND json_type(j, '$[0]') = 'VARCHAR' AND json_type(j, '$[1]') = 'VARCHAR'
      AND json_type(j, '$[2]') IN ('BIGINT', 'UBIGINT')
)
SELECT author1, author2, min(year) AS first_year FROM typed WHERE year >= 1990 GROUP BY author1, author2
