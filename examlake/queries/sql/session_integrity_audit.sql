WITH sessions AS (
    SELECT
        session_id,
        min(event_time) FILTER (event_type = 'session_start') AS started,
        max(event_time) FILTER (event_type = 'session_end') AS ended,
        count(DISTINCT event_time) FILTER (event_type = 'session_start') AS starts,
        max(event_time) FILTER (event_type IN ('answer_submit', 'answer_resubmit', 'test_submit')) AS submitted,
        count(DISTINCT student_id) AS students,
        count(DISTINCT test_id) AS tests
    FROM exam_events
    WHERE session_id <> ''
    GROUP BY ALL
)
SELECT
    session_id,
    started IS NULL AS no_start,
    ended IS NULL AS no_end,
    starts > 1 AS restarted,
    coalesce(ended < started, false) AS end_before_start,
    coalesce(submitted > ended, false) AS submitted_after_end,
    students > 1 AS mixed_students,
    tests > 1 AS mixed_tests
FROM sessions
WHERE no_start OR no_end OR restarted OR end_before_start OR submitted_after_end OR mixed_students OR mixed_tests
