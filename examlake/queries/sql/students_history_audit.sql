WITH versions AS (
    SELECT *, lead(start_date) OVER (PARTITION BY student_id ORDER BY start_date) AS next_start_date FROM students_dim
),
faults AS (
    SELECT *, 'empty_range' AS fault FROM versions WHERE end_date <= start_date
    UNION ALL
    SELECT *, 'gap' FROM versions WHERE end_date < next_start_date
    UNION ALL
    SELECT *, 'overlap' FROM versions WHERE coalesce(end_date, DATE 'infinity') > next_start_date
    UNION ALL
    SELECT *, 'wrong_current_flag' FROM versions WHERE is_current <> (coalesce(end_date, next_start_date) IS NULL)
)
SELECT student_id, start_date, fault, end_date, next_start_date FROM faults
