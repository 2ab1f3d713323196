-- with: student_days
SELECT event_id, e.student_id, event_type, event_time, student_name, class_name, email, version_start
FROM exam_events AS e
LEFT JOIN student_days AS s ON s.student_id = e.student_id AND s.day = event_time::DATE
