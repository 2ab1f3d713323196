WITH candidates AS (
    SELECT student_id, student_name, class_name, email, start_date, NULL AS update_id FROM students_dim
    UNION ALL
    SELECT student_id, student_name, class_name, email, effective_date, update_id
    FROM student_updates
    WHERE student_id IS NOT NULL AND effective_date IS NOT NULL
),
daily AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY student_id, start_date ORDER BY update_id DESC NULLS LAST) = 1
),
changes AS (
    SELECT * FROM daily
    WINDOW history AS (PARTITION BY student_id ORDER BY start_date)
    QUALIFY row_number() OVER history = 1
        OR student_name IS DISTINCT FROM lag(student_name) OVER history
        OR class_name IS DISTINCT FROM lag(class_name) OVER history
        OR email IS DISTINCT FROM lag(email) OVER history
)
SELECT
    student_id, student_name, class_name, email,
    lead(start_date) OVER history IS NULL AS is_current,
    start_date,
    lead(start_date) OVER history AS end_date
FROM changes
WINDOW history AS (PARTITION BY student_id ORDER BY start_date)
