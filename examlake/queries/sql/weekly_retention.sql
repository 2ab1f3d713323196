WITH weeks AS (
    SELECT
        student_id,
        date_trunc('week', event_time)::DATE AS week,
        min(week) OVER (PARTITION BY student_id) AS cohort_week
    FROM exam_events
    WHERE event_time IS NOT NULL AND student_id <> ''
),
cohorts AS (SELECT cohort_week, count(DISTINCT student_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT student_id) AS active_students,
    cohort_size,
    active_students / cohort_size AS retention
FROM weeks
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
