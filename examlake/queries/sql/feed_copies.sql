-- with: feed_lines
-- The copies of each event in the feed, and how many came an hour or more after the first.
WITH copies AS (
    SELECT *, min(publish_time) OVER (PARTITION BY student_id, event_id) AS first_publish_time
    FROM feed_lines
    WHERE reason IS NULL AND event_id IS NOT NULL
)
SELECT
    student_id,
    event_id,
    count(*) AS copies,
    first_publish_time,
    count(*) FILTER (publish_time >= first_publish_time + INTERVAL 1 HOUR) AS distant_copies
FROM copies
GROUP BY student_id, event_id, first_publish_time
