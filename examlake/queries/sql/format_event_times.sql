SELECT
    event_id,
    student_id,
    replace(strftime(event_time::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_time,
    replace(iso_time, 'T', ' ') AS spaced_time,
    strftime(event_time::TIMESTAMP, '%Y-%m-%d') AS event_day
FROM exam_events
