WITH options AS (
    SELECT *, generate_subscripts(answer_options, 1)::INTEGER AS option_no, unnest(answer_options) AS option_text
    FROM questions_dim
),
lettered AS (
    SELECT *, CASE WHEN option_no <= 26 THEN [chr(64 + option_no), chr(96 + option_no)] END AS letters FROM options
)
SELECT
    test_id, question_id, option_no, option_text,
    coalesce(list_contains(letters, trim(correct_answer, ' ')), false) AS is_key,
    count(*) FILTER (event_type = 'answer_submit' AND list_contains(letters, trim(answer, ' '))) AS picks,
    picks / nullif(sum(picks) OVER (PARTITION BY test_id, question_id), 0) AS pick_share
FROM lettered
LEFT JOIN exam_events USING (test_id, question_id)
GROUP BY test_id, question_id, option_no, option_text, is_key
