WITH spans AS (
    SELECT student_id, session_id, min(event_time) AS span_start, max(event_time) AS span_end
    FROM exam_events
    WHERE event_time IS NOT NULL AND student_id <> '' AND session_id <> ''
    GROUP BY ALL
)
SELECT a.*, count(*) AS overlapping_sessions, min(greatest(a.span_start, b.span_start)) AS first_overlap_time
FROM spans AS a
JOIN spans AS b ON a.student_id = b.student_id AND a.session_id <> b.session_id
WHERE a.span_start <= b.span_end AND b.span_start <= a.span_end
GROUP BY ALL
