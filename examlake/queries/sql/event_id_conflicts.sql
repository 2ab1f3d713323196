SELECT
    event_id,
    count(*) AS copies,
    count(DISTINCT (
        event_type, test_id, student_id, question_id, session_id, answer, is_correct_answer, attempt_no, event_time
    )) AS variants,
    count(DISTINCT [student_id]) AS students,
    min(process_ts) AS first_process_ts,
    max(process_ts) AS last_process_ts
FROM exam_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING variants > 1
