-- with: student_test_scores
WITH results AS (
    SELECT
        student_id, score,
        date_trunc('week', last_answer_time)::DATE AS week_start,
        avg(score) OVER (PARTITION BY student_id ORDER BY week_start) AS so_far
    FROM student_test_scores
)
SELECT
    student_id,
    week_start,
    count(*) AS tests,
    avg(score) AS mean_score,
    lag(mean_score) OVER (PARTITION BY student_id ORDER BY week_start) AS previous_mean_score,
    max(so_far) AS running_mean_score
FROM results
GROUP BY student_id, week_start
