SELECT
    event_id, student_id, event_type, test_id, question_id, answer,
    q.question_id IS NOT NULL AS question_found,
    question_text, answer_options, question_order, correct_answer, difficulty_tag
FROM exam_events
LEFT JOIN questions_dim AS q USING (test_id, question_id)
