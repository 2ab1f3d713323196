WITH slots AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, event_time) AS slot,
        count(*) FILTER (event_type IN ('store_error', 'error')) AS errors,
        count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit', 'test_submit')) AS successes,
        list(student_id) FILTER (event_type IN ('store_error', 'error')) AS students
    FROM exam_events
    WHERE event_time IS NOT NULL
    GROUP BY slot
    HAVING errors >= 3 AND 5 * errors >= errors + successes
),
marked AS (SELECT *, slot - INTERVAL 10 MINUTE IS DISTINCT FROM lag(slot) OVER (ORDER BY slot) AS opens FROM slots),
runs AS (SELECT *, max(slot) FILTER (opens) OVER (ORDER BY slot) AS incident_start FROM marked)
SELECT
    incident_start,
    max(slot) + INTERVAL 10 MINUTE AS incident_end,
    sum(errors)::BIGINT AS store_errors,
    sum(successes)::BIGINT AS submissions,
    list_unique(flatten(list(students)))::BIGINT AS students_hit
FROM runs
GROUP BY incident_start
