-- Each student's started session in each test, and whether it ended without a hand-in.
SELECT
    session_id, test_id, student_id,
    min(event_time) FILTER (event_type = 'session_start') AS start_time,
    count(*) FILTER (event_type = 'test_submit') = 0 AS abandoned
FROM exam_events
WHERE session_id <> '' AND test_id <> '' AND student_id <> ''
GROUP BY ALL
HAVING start_time IS NOT NULL
