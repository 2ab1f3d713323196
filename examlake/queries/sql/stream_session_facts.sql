-- with: session_bounds, session_expiry
SELECT
    b.session_id, session_start, session_end, duration_seconds,
    count(DISTINCT nullif(question_id, '')) AS questions_viewed,
    count(*) FILTER (event_type IN ('answer_submit', 'question_submit')) AS questions_submitted,
    expired,
    session_start::DATE AS event_day
FROM session_bounds AS b
JOIN session_expiry AS x ON x.session_id IS NOT DISTINCT FROM b.session_id
JOIN exam_events AS e ON e.session_id IS NOT DISTINCT FROM b.session_id
WHERE event_time IS NOT NULL
GROUP BY ALL
