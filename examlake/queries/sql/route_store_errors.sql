SELECT
    event_id, event_type, test_id, student_id, question_id, session_id, event_time,
    (CASE WHEN json_valid(extras) THEN extras END) ->> 'error_payload' AS error_payload
FROM exam_events
WHERE event_type IN ('store_error', 'error')
