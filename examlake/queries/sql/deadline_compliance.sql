WITH takers AS (
    SELECT test_id, student_id, (min(event_time) FILTER (event_type = 'test_submit'))::DATE AS handed_in
    FROM exam_events
    WHERE event_time IS NOT NULL AND student_id <> ''
    GROUP BY ALL
)
SELECT
    test_id, teacher_id, deadline_date,
    count(student_id) AS students,
    count(handed_in) FILTER (deadline_date IS NULL OR handed_in <= deadline_date) AS on_time,
    count(handed_in) FILTER (handed_in > deadline_date) AS after_deadline,
    count(student_id) - count(handed_in) AS never_submitted
FROM tests_dim
LEFT JOIN takers USING (test_id)
GROUP BY test_id, teacher_id, deadline_date
