SELECT *
FROM exam_events
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY student_id, event_id
    ORDER BY process_ts, event_time,
        event_type, test_id, question_id, session_id, answer, is_correct_answer, attempt_no, extras
) = 1
