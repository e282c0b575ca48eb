WITH parsed AS (
    SELECT line_no, string_split(trim(raw_line), ' ') AS fields FROM word_vectors
), numbers AS (
    SELECT line_no, fields[1] AS token, list_transform(fields[2:], lambda f: try_cast(f AS DOUBLE)) AS v FROM parsed
), latest AS (
    SELECT token, arg_max(v, line_no) AS v
    FROM numbers
    WHERE len(v) = 300 AND len(list_filter(v, lambda x: isfinite(x))) = 300
    GROUP BY token
)
SELECT token, list_transform(v, lambda x: if(norm > 0, x / norm, x)) AS embedding
FROM (SELECT *, sqrt(list_dot_product(v, v)) AS norm FROM latest)
