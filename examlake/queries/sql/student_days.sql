-- For each student and day with an event, the version that was valid then.
SELECT e.student_id, e.day, student_name, class_name, email, start_date AS version_start
FROM (SELECT DISTINCT student_id, event_time::DATE AS day FROM exam_events) AS e
JOIN students_dim AS s ON s.student_id = e.student_id
WHERE start_date <= e.day AND (end_date IS NULL OR end_date > e.day)
QUALIFY row_number() OVER (PARTITION BY e.student_id, e.day ORDER BY start_date DESC) = 1
