WITH timed AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY session_id ORDER BY event_time) AS gap
    FROM exam_events
    WHERE event_time IS NOT NULL AND session_id <> ''
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 1800000000) OVER (PARTITION BY session_id ORDER BY event_time) AS visit
    FROM timed
)
SELECT
    session_id,
    visit::INTEGER AS visit_no,
    min(event_time) AS visit_start,
    max(event_time) AS visit_end,
    count(*) AS event_count,
    (epoch_us(visit_end) - epoch_us(visit_start)) // 1000000 AS active_seconds,
    (epoch_us(visit_start) - lag(epoch_us(visit_end)) OVER (PARTITION BY session_id ORDER BY visit)) // 1000000
        AS idle_seconds_before
FROM numbered
GROUP BY session_id, visit
