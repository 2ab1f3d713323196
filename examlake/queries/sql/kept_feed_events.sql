-- with: feed_lines
-- The first copy of each event in the feed.
SELECT * EXCLUDE (publish_time, payload, doc, reason)
FROM feed_lines
WHERE reason IS NULL
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY student_id, event_id ORDER BY message_id) = 1
