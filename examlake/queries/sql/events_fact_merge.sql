-- with: kept_feed_events
SELECT * EXCLUDE (process_ts, extras), 'stored' AS origin FROM exam_events
UNION ALL
SELECT * EXCLUDE (message_id, extras), 'feed'
FROM kept_feed_events AS f
WHERE NOT EXISTS (
    FROM exam_events AS e WHERE e.event_id = f.event_id AND e.student_id IS NOT DISTINCT FROM f.student_id
)
