-- with: kept_feed_events, batch_sessions_fact
SELECT
    'events_fact' AS table_name,
    event_time::DATE AS event_day,
    count(*) AS row_count,
    count(DISTINCT student_id) AS students,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM kept_feed_events
GROUP BY ALL
UNION ALL
SELECT 'sessions_fact', event_day, count(*), count(DISTINCT student_id), min(session_start), max(session_end)
FROM batch_sessions_fact
GROUP BY ALL
