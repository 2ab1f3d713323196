-- Every message, with its payload as `doc` if that is one JSON object.
SELECT *, CASE WHEN json_valid(payload) AND ltrim(payload) LIKE '{%' THEN payload END AS doc
FROM event_feed
