WITH views AS (
    SELECT DISTINCT session_id, test_id, question_id, event_time
    FROM exam_events
    WHERE event_type = 'page_view' AND event_time IS NOT NULL
        AND session_id <> '' AND test_id <> '' AND question_id <> ''
),
moves AS (
    SELECT session_id, event_time
    FROM exam_events
    WHERE event_type IN ('page_view', 'test_submit', 'session_end') AND event_time IS NOT NULL
),
dwells AS (
    SELECT test_id, question_id, (epoch_us(m.event_time) - epoch_us(v.event_time)) / 1000000 AS dwell
    FROM views AS v
    ASOF JOIN moves AS m ON m.session_id = v.session_id AND v.event_time < m.event_time
)
SELECT
    test_id, question_id,
    count(*) AS view_count, avg(dwell) AS mean_seconds, median(dwell) AS median_seconds, max(dwell) AS max_seconds
FROM dwells
WHERE dwell <= 1800
GROUP BY ALL
