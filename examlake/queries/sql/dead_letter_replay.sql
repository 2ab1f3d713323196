-- with: feed_lines
SELECT * EXCLUDE (publish_time, payload, doc, extras) REPLACE (publish_time AS event_time)
FROM feed_lines AS letter
WHERE reason IN ('missing_client_ts', 'bad_client_ts')
    AND event_id IS NOT NULL
    AND NOT EXISTS (
        FROM feed_lines AS good
        WHERE good.reason IS NULL
            AND good.event_id = letter.event_id
            AND good.student_id IS NOT DISTINCT FROM letter.student_id
    )
QUALIFY row_number() OVER (PARTITION BY student_id, event_id ORDER BY message_id) = 1
