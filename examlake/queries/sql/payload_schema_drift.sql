-- with: feed_objects
WITH members AS (SELECT publish_time, doc, unnest(list_distinct(json_keys(doc))) AS field_name FROM feed_objects)
SELECT
    field_name,
    CASE json_type(doc, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_type,
    count(*) AS line_count,
    min(publish_time) AS first_seen,
    max(publish_time) AS last_seen,
    field_name IN (
        'event_id', 'event_type', 'test_id', 'student_id', 'question_id', 'session_id',
        'answer', 'is_correct_answer', 'attempt_no', 'client_ts'
    ) AS in_contract
FROM members
GROUP BY ALL
