WITH timely AS (SELECT DISTINCT * FROM search_feedback WHERE received_at <= event_time + INTERVAL 1 HOUR)
SELECT i.event_id, i.search_uuid, i.ranker, count(c.event_id) AS click_count
FROM timely i LEFT JOIN timely c
  ON c.event_kind = 'click' AND c.search_uuid = i.search_uuid
 AND c.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 24 HOUR
WHERE i.event_kind = 'impression'
GROUP BY i.event_id, i.search_uuid, i.ranker
