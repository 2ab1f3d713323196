-- with: final_marks
SELECT
    test_id,
    student_id,
    count(*) AS questions_answered,
    sum(mark)::BIGINT AS questions_correct,
    questions_correct / greatest(questions_answered, coalesce(total_questions, 0)) AS score,
    max(event_time) AS last_answer_time
FROM final_marks
LEFT JOIN tests_dim USING (test_id)
GROUP BY test_id, student_id, total_questions
