WITH RECURSIVE holders AS (
    SELECT student_id, 'session' AS kind, session_id AS token FROM exam_events
    UNION
    SELECT student_id, 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM students_dim
),
links AS (
    SELECT DISTINCT a.student_id AS source, b.student_id AS target
    FROM holders AS a
    JOIN holders AS b USING (kind, token)
    WHERE token <> '' AND a.student_id <> '' AND b.student_id <> ''
),
reach AS (
    SELECT source, target FROM links
    UNION
    SELECT reach.source, links.target FROM reach JOIN links ON links.source = reach.target
)
SELECT source AS student_id, min(target) AS group_id, count(*) AS group_size
FROM reach
GROUP BY source
HAVING group_size > 1
