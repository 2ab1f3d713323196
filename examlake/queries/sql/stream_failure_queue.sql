-- with: feed_lines
SELECT DISTINCT
    message_id,
    publish_time,
    payload AS raw,
    coalesce(line.reason, 'store_failure') AS reason,
    CASE WHEN line.reason IS NULL THEN doc ->> 'error_payload' END AS error_payload
FROM feed_lines AS line
WHERE line.reason IS NOT NULL OR event_type IN ('store_error', 'error')
