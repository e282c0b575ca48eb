WITH RECURSIVE links AS MATERIALIZED {training_neighbours},
labels(author, component) USING KEY (author) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.component)
    FROM labels changed JOIN links ON a = changed.author JOIN recurring.labels known ON known.author = b
    WHERE changed.component < known.component
    GROUP BY b
)
SELECT author, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
