-- with: feed_lines
SELECT
    message_id,
    CASE WHEN json_type(doc, 'client_ts') = 'VARCHAR' THEN doc ->> 'client_ts' END AS client_ts,
    event_time,
    CASE WHEN reason IS NOT NULL THEN 'bad' WHEN event_time IS NULL THEN 'untimed' ELSE 'valid' END AS status
FROM feed_lines
WHERE reason IS NULL OR reason = 'bad_client_ts'
