-- with: feed_lines
WITH judged AS (
    SELECT
        publish_time,
        CASE
            WHEN reason IS NOT NULL THEN reason
            WHEN event_id IS NULL THEN 'kept'
            WHEN row_number() OVER (PARTITION BY reason, student_id, event_id ORDER BY message_id) = 1 THEN 'kept'
            ELSE 'duplicate'
        END AS outcome
    FROM feed_lines
)
SELECT
    date_trunc('hour', publish_time) AS publish_hour,
    count(*) AS line_count,
    count(*) FILTER (outcome = 'malformed_json') AS malformed_json,
    count(*) FILTER (outcome = 'missing_client_ts') AS missing_client_ts,
    count(*) FILTER (outcome = 'bad_client_ts') AS bad_client_ts,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'kept') AS kept
FROM judged
GROUP BY ALL
