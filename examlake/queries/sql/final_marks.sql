-- Each student's latest answer to each question.
SELECT test_id, student_id, question_id, coalesce(is_correct_answer, false)::INTEGER AS mark, event_time
FROM exam_events
WHERE event_type IN ('answer_submit', 'answer_resubmit') AND event_time IS NOT NULL
    AND test_id <> '' AND student_id <> '' AND question_id <> ''
QUALIFY row_number() OVER (PARTITION BY test_id, student_id, question_id ORDER BY event_time DESC, mark DESC) = 1
