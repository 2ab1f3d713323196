SELECT
    test_id,
    question_id,
    count(*) FILTER (event_type = 'page_view') AS total_page_views,
    count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit')) AS total_attempts,
    count(*) FILTER (event_type = 'answer_resubmit') AS total_resubmits,
    count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS correct_answers,
    count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer) AS wrong_answers,
    coalesce(wrong_answers / nullif(count(attempt_no), 0), 0) AS wrong_answer_rate,
    min(event_time) AS first_seen_ts,
    max(event_time) AS last_seen_ts
FROM exam_events
WHERE question_id IS NOT NULL
GROUP BY test_id, question_id
