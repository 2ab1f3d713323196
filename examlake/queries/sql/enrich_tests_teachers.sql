SELECT
    event_id, student_id, event_type, test_id, test_name, title, subject, total_questions,
    creation_date, deadline_date, teacher_id, teacher_name, department
FROM exam_events
LEFT JOIN tests_dim USING (test_id)
LEFT JOIN teachers_dim USING (teacher_id)
