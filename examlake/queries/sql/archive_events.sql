-- with: dedup_events
SELECT
    event_time::DATE AS event_day,
    count(*) AS event_count,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT student_id) AS students,
    min(event_time) AS first_time,
    max(event_time) AS last_time,
    max(process_ts) AS last_process_ts
FROM dedup_events
GROUP BY ALL
