WITH answers AS (
    SELECT
        test_id, question_id, is_correct_answer,
        translate(trim(answer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS given,
        translate(trim(correct_answer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS expected
    FROM exam_events
    JOIN questions_dim USING (test_id, question_id)
    WHERE event_type IN ('answer_submit', 'answer_resubmit')
)
SELECT
    test_id,
    question_id,
    count(*) AS graded,
    count(*) FILTER (given = expected) AS right_by_key,
    count(*) FILTER (given <> expected AND is_correct_answer) AS wrongly_accepted,
    count(*) FILTER (given = expected AND NOT is_correct_answer) AS wrongly_refused,
    count(*) - count(is_correct_answer) AS unflagged,
    (wrongly_accepted + wrongly_refused) / nullif(graded - unflagged, 0) AS disagreement_rate
FROM answers
WHERE given <> '' AND expected <> ''
GROUP BY test_id, question_id
