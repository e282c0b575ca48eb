WITH events AS (SELECT DISTINCT * FROM search_feedback)
SELECT i.ranker, i.query_text, count(c.event_id) AS clicks
FROM events i LEFT JOIN events c ON c.event_kind = 'click' AND c.search_uuid = i.search_uuid
WHERE i.event_kind = 'impression' AND i.explored
GROUP BY i.event_id, i.ranker, i.query_text
