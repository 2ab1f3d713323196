SELECT 'students' AS dimension, student_id AS missing_id, NULL::VARCHAR AS parent_test_id, count(*) AS referring_rows
FROM exam_events ANTI JOIN students_dim USING (student_id)
WHERE student_id <> '' GROUP BY ALL
UNION ALL
SELECT 'tests', test_id, NULL, count(*)
FROM exam_events ANTI JOIN tests_dim USING (test_id)
WHERE test_id <> '' GROUP BY ALL
UNION ALL
SELECT 'questions', question_id, test_id, count(*)
FROM exam_events ANTI JOIN questions_dim USING (test_id, question_id)
WHERE test_id <> '' AND question_id <> '' GROUP BY ALL
UNION ALL
SELECT 'teachers', teacher_id, NULL, count(*)
FROM tests_dim ANTI JOIN teachers_dim USING (teacher_id)
WHERE teacher_id <> '' GROUP BY ALL
