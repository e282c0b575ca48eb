WITH records AS (
    SELECT file_name, line_no, ends_with(file_name, '.tsv') AS is_tsv,
           if(is_tsv, chr(9), ',') || raw_line AS record,
           if(is_tsv, '\t *("(?:[^"]|"")*"|[^"\t ][^\t]*|) *', ',("(?:[^"]|"")*"|[^",][^,]*|)') AS field
    FROM people_lines
    WHERE line_no <> 1 AND raw_line <> ''
), split AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(record, field, 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                              WHEN is_tsv THEN rtrim(f, ' ') ELSE f END
           ) AS f
    FROM records
    WHERE regexp_full_match(record, '(?:' || field || ')+')
), people AS (
    SELECT file_name, line_no, nullif(f[1], '') AS name, nullif(f[2], '') AS email, nullif(f[3], '') AS country,
           try_cast(regexp_extract(f[4], '^\$([0-9]+)$', 1) AS INTEGER) AS salary,
           try_cast(regexp_extract(f[5], '^[0-9]+$') AS INTEGER) AS experience
    FROM split
    WHERE len(f) = 5 AND salary IS NOT NULL AND experience IS NOT NULL
)
SELECT * FROM people
