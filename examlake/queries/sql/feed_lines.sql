-- with: feed_objects, feed_instants
-- Every message with its typed fields and, if it is rejected, the reason.
SELECT
    message_id, publish_time, payload, doc,
    doc ->> 'event_id' AS event_id,
    doc ->> 'event_type' AS event_type,
    doc ->> 'test_id' AS test_id,
    doc ->> 'student_id' AS student_id,
    doc ->> 'question_id' AS question_id,
    doc ->> 'session_id' AS session_id,
    doc ->> 'answer' AS answer,
    CASE
        WHEN (doc ->> 'is_correct_answer') IN ('true', '1') THEN true
        WHEN (doc ->> 'is_correct_answer') IN ('false', '0') THEN false
    END AS is_correct_answer,
    try_cast(nullif(regexp_extract(doc ->> 'attempt_no', '^-?[0-9]+$'), '') AS INTEGER) AS attempt_no,
    instant AS event_time,
    '{' || nullif(array_to_string([
        to_json(name)::VARCHAR || ':' || (doc -> ('/' || name))::VARCHAR
        FOR name IN json_keys(doc)
        IF NOT list_contains([
            'event_id', 'event_type', 'test_id', 'student_id', 'question_id', 'session_id',
            'answer', 'is_correct_answer', 'attempt_no', 'client_ts'
        ], name)
    ], ','), '') || '}' AS extras,
    CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN NOT list_contains(json_keys(doc), 'client_ts') THEN 'missing_client_ts'
        WHEN (doc ->> 'client_ts') IS NOT NULL AND instant IS NULL THEN 'bad_client_ts'
    END AS reason
FROM feed_objects
LEFT JOIN feed_instants ON sent = (doc ->> 'client_ts')
