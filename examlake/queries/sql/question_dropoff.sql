WITH sittings AS (
    SELECT
        test_id,
        session_id,
        count(*) FILTER (event_type = 'test_submit') = 0 AS abandoned,
        last(question_id ORDER BY event_time, question_id)
            FILTER (event_time IS NOT NULL AND question_id <> '') AS last_question
    FROM exam_events
    WHERE test_id <> '' AND session_id <> ''
    GROUP BY test_id, session_id
)
SELECT
    test_id, question_id, question_order,
    count(DISTINCT session_id) AS reached,
    count(DISTINCT session_id) FILTER (abandoned AND question_id = last_question) AS abandoned_here,
    abandoned_here / reached AS dropoff_rate
FROM exam_events
JOIN sittings USING (test_id, session_id)
LEFT JOIN questions_dim USING (test_id, question_id)
WHERE event_time IS NOT NULL AND question_id <> ''
GROUP BY test_id, question_id, question_order
