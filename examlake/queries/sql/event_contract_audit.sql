WITH checked AS (
    SELECT
        process_ts::DATE AS load_day,
        coalesce(event_id, '') = '' AS no_event,
        coalesce(student_id, '') = '' AS no_student,
        coalesce(test_id, '') = '' AS no_test,
        coalesce(session_id, '') = '' AS no_session,
        event_time IS NULL AS no_time,
        coalesce(event_type, '') NOT IN (
            'session_start', 'session_end', 'page_view', 'answer_submit', 'answer_resubmit',
            'test_submit', 'store_error'
        ) AS odd_type,
        event_type IN ('answer_submit', 'answer_resubmit')
            AND (coalesce(question_id, '') = '' OR coalesce(attempt_no, 0) < 1) AS incomplete
    FROM exam_events
)
SELECT
    load_day,
    count(*) AS event_count,
    count(*) FILTER (no_event) AS missing_event_id,
    count(*) FILTER (no_student) AS missing_student_id,
    count(*) FILTER (no_test) AS missing_test_id,
    count(*) FILTER (no_session) AS missing_session_id,
    count(*) FILTER (no_time) AS missing_time,
    count(*) FILTER (odd_type) AS unknown_type,
    count(*) FILTER (incomplete) AS incomplete_answer,
    count(*) FILTER (no_event OR no_student OR no_test OR no_session OR no_time OR odd_type OR incomplete)
        AS invalid_events
FROM checked
GROUP BY ALL
