-- Each student's first judged try at each question.
SELECT student_id, test_id, question_id, is_correct_answer AS is_correct, event_time AS response_time
FROM exam_events
WHERE event_type = 'answer_submit' AND event_time IS NOT NULL AND is_correct_answer IS NOT NULL
    AND student_id <> '' AND test_id <> '' AND question_id <> ''
QUALIFY row_number() OVER (PARTITION BY student_id, test_id, question_id ORDER BY event_time, is_correct DESC) = 1
