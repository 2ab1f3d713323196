SELECT
    CASE grouping(department, teacher_id, test_id)
        WHEN 0 THEN 'test' WHEN 1 THEN 'teacher' WHEN 3 THEN 'department' ELSE 'all'
    END AS grain,
    department, teacher_id, test_id,
    count(*) AS event_count,
    count(DISTINCT student_id) AS students,
    count(*) FILTER (event_type = 'test_submit') AS test_submits,
    count(*) FILTER (event_type = 'store_error') AS store_errors,
    count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS correct_answers,
    count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer) AS wrong_answers
FROM exam_events
LEFT JOIN tests_dim USING (test_id)
LEFT JOIN teachers_dim USING (teacher_id)
GROUP BY ROLLUP (department, teacher_id, test_id)
