WITH verdicts AS (
    SELECT
        test_id,
        question_id,
        first(is_correct_answer ORDER BY event_time, is_correct_answer DESC)
            FILTER (event_type = 'answer_submit') AS was_right,
        last(is_correct_answer ORDER BY event_time, is_correct_answer)
            FILTER (event_type = 'answer_resubmit') AS is_right
    FROM exam_events
    WHERE event_time IS NOT NULL AND is_correct_answer IS NOT NULL
        AND session_id <> '' AND test_id <> '' AND question_id <> ''
    GROUP BY session_id, test_id, question_id
)
SELECT
    test_id,
    question_id,
    count(*) AS revisions,
    count(*) FILTER (NOT was_right AND is_right) AS wrong_to_right,
    count(*) FILTER (was_right AND NOT is_right) AS right_to_wrong,
    count(*) FILTER (was_right AND is_right) AS stayed_right,
    count(*) FILTER (NOT was_right AND NOT is_right) AS stayed_wrong
FROM verdicts
WHERE was_right IS NOT NULL AND is_right IS NOT NULL
GROUP BY ALL
