WITH timed AS (SELECT * FROM exam_events WHERE event_time IS NOT NULL AND test_id <> '' AND session_id <> ''),
starts AS (
    SELECT *, min(event_time) FILTER (event_type = 'session_start') OVER (PARTITION BY test_id, session_id) AS t1
    FROM timed
),
views AS (
    SELECT *, min(event_time) FILTER (event_type = 'page_view' AND event_time >= t1)
        OVER (PARTITION BY test_id, session_id) AS t2
    FROM starts
),
answers AS (
    SELECT *, min(event_time) FILTER (event_type IN ('answer_submit', 'answer_resubmit') AND event_time >= t2)
        OVER (PARTITION BY test_id, session_id) AS t3
    FROM views
),
hand_ins AS (
    SELECT *, min(event_time) FILTER (event_type = 'test_submit' AND event_time >= t3)
        OVER (PARTITION BY test_id, session_id) AS t4
    FROM answers
)
SELECT
    test_id,
    count(DISTINCT session_id) AS sittings,
    count(DISTINCT session_id) FILTER (t1 IS NOT NULL) AS started,
    count(DISTINCT session_id) FILTER (t2 IS NOT NULL) AS viewed,
    count(DISTINCT session_id) FILTER (t3 IS NOT NULL) AS answered,
    count(DISTINCT session_id) FILTER (t4 IS NOT NULL) AS submitted,
    count(DISTINCT session_id) FILTER (event_type = 'session_end' AND event_time >= t4) AS ended
FROM hand_ins
GROUP BY test_id
