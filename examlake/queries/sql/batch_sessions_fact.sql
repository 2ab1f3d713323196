-- with: kept_feed_events
WITH timed AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY session_id ORDER BY event_time) AS gap
    FROM kept_feed_events
    WHERE event_time IS NOT NULL
)
SELECT
    session_id,
    first(test_id ORDER BY event_time, message_id) AS test_id,
    first(student_id ORDER BY event_time, message_id) AS student_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS duration_seconds,
    count(DISTINCT nullif(question_id, '')) AS questions_viewed,
    count(*) FILTER (event_type IN ('answer_submit', 'question_submit')) AS questions_submitted,
    coalesce(max(gap) > 1800000000, false)::INTEGER AS expired,
    session_start::DATE AS event_day
FROM timed
GROUP BY session_id
