WITH windowed AS (
    SELECT event_type, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM exam_events
    WHERE event_time IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) FILTER (event_type IN ('store_error', 'error')) AS store_errors,
    count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit', 'test_submit')) AS submissions,
    store_errors / (store_errors + submissions) AS error_rate
FROM windowed
GROUP BY window_start
HAVING store_errors >= 3 AND 4 * store_errors >= submissions
