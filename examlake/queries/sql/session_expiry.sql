WITH timed AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY session_id ORDER BY event_time) AS gap
    FROM exam_events
    WHERE event_time IS NOT NULL
)
SELECT session_id, coalesce(max(gap) > 1800000000, false)::INTEGER AS expired FROM timed GROUP BY ALL
