WITH events AS (
    SELECT DISTINCT event_id, event_kind, search_uuid, ranker, event_time,
        received_at > event_time + INTERVAL 1 HOUR AS is_late
    FROM search_feedback
),
matched AS (
    SELECT click.event_id, click.is_late, click.event_time, shown.event_id AS impression_id, shown.ranker,
        (epoch_us(click.event_time) - epoch_us(shown.event_time)) / 1e6 AS wait_seconds
    FROM (FROM events WHERE event_kind = 'click') click
    LEFT JOIN (FROM events WHERE event_kind = 'impression' AND NOT is_late) shown
        ON shown.search_uuid = click.search_uuid AND shown.is_late = click.is_late
        AND click.event_time BETWEEN shown.event_time AND shown.event_time + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY click.event_id ORDER BY shown.event_time DESC, shown.event_id DESC) = 1
)
SELECT event_id,
    CASE WHEN is_late THEN 'late' WHEN impression_id IS NULL THEN 'unmatched' ELSE 'credited' END AS verdict,
    impression_id, ranker, wait_seconds,
    CASE WHEN impression_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY impression_id ORDER BY event_time, event_id) END AS click_no
FROM matched
