-- with: feed_lines
SELECT * EXCLUDE (publish_time, payload, doc, reason) FROM feed_lines WHERE reason IS NULL
