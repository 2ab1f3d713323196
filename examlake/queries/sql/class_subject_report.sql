-- with: student_test_scores, student_days
SELECT
    class_name,
    subject,
    count(*) AS results,
    count(DISTINCT r.student_id) AS students,
    count(DISTINCT test_id) AS tests,
    avg(score) AS mean_score,
    median(score) AS median_score
FROM student_test_scores AS r
LEFT JOIN student_days AS s ON s.student_id = r.student_id AND s.day = last_answer_time::DATE
LEFT JOIN tests_dim USING (test_id)
GROUP BY ALL
