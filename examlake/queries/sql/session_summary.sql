SELECT
    session_id,
    min(test_id) AS test_id,
    min(student_id) AS student_id,
    min(event_time) FILTER (event_type = 'session_start') AS session_start_time,
    max(event_time) FILTER (event_type = 'session_end') AS session_end_time,
    coalesce(session_end_time, max(event_time)) AS effective_session_end_time,
    count(*) FILTER (event_type = 'page_view') AS total_page_views,
    count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit')) AS total_answers_submitted,
    count(*) FILTER (event_type = 'answer_resubmit') AS total_resubmits,
    count(*) FILTER (event_type = 'store_error') AS total_store_errors,
    count(*) FILTER (event_type = 'test_submit') AS test_submit_flag,
    count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS correct_answers,
    count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer) AS wrong_answers
FROM exam_events
GROUP BY session_id
