SELECT ranker, count(DISTINCT event_id) AS rewards, row_number() OVER (ORDER BY rewards DESC, ranker) = 1 AS is_best
FROM search_feedback
WHERE event_kind = 'click'
  AND search_uuid IN (SELECT search_uuid FROM search_feedback WHERE event_kind = 'impression' AND explored)
GROUP BY ranker
