WITH errors AS (
    SELECT
        event_id, student_id, session_id, question_id,
        event_time AS error_time,
        CASE WHEN question_id <> '' THEN 'answer' ELSE 'test' END AS failed_call
    FROM exam_events
    WHERE event_type IN ('store_error', 'error') AND event_time IS NOT NULL AND session_id <> ''
),
traced AS (
    SELECT
        *,
        (
            SELECT min(event_time)
            FROM exam_events AS s
            WHERE s.session_id = e.session_id AND event_time >= error_time AND CASE failed_call
                WHEN 'test' THEN event_type = 'test_submit'
                ELSE event_type IN ('answer_submit', 'answer_resubmit') AND s.question_id = e.question_id
            END
        ) AS recovered_time
    FROM errors AS e
)
SELECT
    *,
    (epoch_us(recovered_time) - epoch_us(error_time)) // 1000000 AS seconds_to_recover,
    recovered_time IS NULL AS lost
FROM traced
