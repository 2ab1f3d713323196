-- with: feed_lines
SELECT
    message_id, event_id, event_type, test_id, student_id, question_id, session_id, answer,
    doc ->> 'is_correct_answer' AS is_correct_answer,
    doc ->> 'attempt_no' AS attempt_no,
    doc ->> 'client_ts' AS client_ts
FROM feed_lines
WHERE doc IS NOT NULL
