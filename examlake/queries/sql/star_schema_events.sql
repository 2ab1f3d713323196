-- with: dedup_events, student_days
WITH started AS (
    SELECT
        *,
        min(event_time) FILTER (event_type = 'session_start' AND session_id <> '')
            OVER (PARTITION BY session_id) AS began
    FROM dedup_events
)
SELECT
    e.* EXCLUDE (process_ts, extras, began),
    CASE
        WHEN event_type IN ('answer_submit', 'answer_resubmit', 'test_submit')
            THEN event_time > began + INTERVAL 30 MINUTE
        ELSE false
    END AS is_late_submission_flag,
    student_name, class_name, question_order, difficulty_tag, test_name, subject, t.teacher_id, teacher_name, department
FROM started AS e
LEFT JOIN student_days AS s ON s.student_id = e.student_id AND s.day = event_time::DATE
LEFT JOIN questions_dim AS q ON q.test_id = e.test_id AND q.question_id = e.question_id
LEFT JOIN tests_dim AS t ON t.test_id = e.test_id
LEFT JOIN teachers_dim AS p ON p.teacher_id = t.teacher_id
