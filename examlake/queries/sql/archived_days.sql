-- What an archive of all stored rows holds per day.
SELECT
    event_time::DATE AS event_day,
    count(DISTINCT process_ts::DATE) AS loads,
    count(*) AS event_count,
    count(DISTINCT event_id) AS event_ids,
    min(event_time) AS first_time,
    max(event_time) AS last_time
FROM exam_events
GROUP BY event_day
