SELECT
    session_id,
    test_id,
    student_id,
    event_time AS session_start,
    max(event_time) OVER (PARTITION BY session_id) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS duration_seconds
FROM exam_events
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY event_time, event_id NULLS FIRST, student_id NULLS FIRST, test_id NULLS FIRST
) = 1
