WITH started AS (
    SELECT
        *,
        min(event_time) FILTER (event_type = 'session_start' AND session_id <> '') OVER (PARTITION BY session_id)
            AS session_start_time,
        epoch_us(event_time) - epoch_us(session_start_time) - 1800000000 AS excess
    FROM exam_events
)
SELECT
    event_id, student_id, session_id, event_type, event_time, session_start_time,
    CASE WHEN event_type IN ('answer_submit', 'answer_resubmit', 'test_submit') THEN excess > 0 ELSE false END
        AS is_late_submission_flag,
    CASE WHEN is_late_submission_flag THEN excess // 1000000 END AS late_by_seconds,
    CASE WHEN is_late_submission_flag THEN excess <= 900000000 END AS within_bug_window
FROM started
