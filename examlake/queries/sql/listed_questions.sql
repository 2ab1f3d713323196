-- Every listed question with its subject and its counts.
SELECT
    test_id, question_id, question_text, difficulty_tag, subject,
    count(attempt_no) AS attempts,
    count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer) AS mistakes
FROM questions_dim
LEFT JOIN tests_dim USING (test_id)
LEFT JOIN exam_events USING (test_id, question_id)
GROUP BY ALL
