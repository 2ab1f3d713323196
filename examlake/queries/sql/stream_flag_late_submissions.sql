-- with: feed_lines, feed_instants
WITH sourced AS (
    SELECT
        *,
        event_time > instant + INTERVAL 30 MINUTE AS computed,
        CASE
            WHEN coalesce(event_type, '') NOT IN ('answer_submit', 'answer_resubmit', 'test_submit')
                THEN 'not_submission'
            WHEN computed IS NOT NULL THEN 'computed'
            WHEN (doc ->> 'is_late_submission_flag') IN ('true', 'false', '1', '0') THEN 'client'
            ELSE 'unknown'
        END AS flag_source
    FROM feed_lines
    LEFT JOIN feed_instants ON sent = (doc ->> 'session_start_time')
    WHERE reason IS NULL
)
SELECT
    message_id, event_id, student_id, event_type, event_time,
    CASE flag_source
        WHEN 'not_submission' THEN false
        WHEN 'computed' THEN computed
        WHEN 'client' THEN (doc ->> 'is_late_submission_flag') IN ('true', '1')
    END AS is_late_submission_flag,
    flag_source
FROM sourced
