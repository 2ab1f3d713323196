-- with: feed_lines
SELECT message_id, payload AS raw, reason FROM feed_lines WHERE reason IS NOT NULL
