-- with: student_days
SELECT
    event_time::DATE AS event_day,
    class_name,
    subject,
    count(*) AS event_count,
    count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit')) AS answers,
    count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS correct_answers,
    count(*) FILTER (event_type = 'test_submit') AS test_submits
FROM exam_events AS e
LEFT JOIN student_days AS s ON s.student_id = e.student_id AND s.day = event_time::DATE
LEFT JOIN tests_dim USING (test_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
