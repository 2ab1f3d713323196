-- The measures by which students are put into segments.
WITH timed AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY student_id ORDER BY event_time) AS gap
    FROM exam_events
    WHERE event_time IS NOT NULL AND student_id <> ''
),
students AS (
    SELECT
        student_id,
        count(*) FILTER (event_type = 'answer_submit') AS submits,
        count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS right_submits,
        count(*) FILTER (event_type = 'answer_resubmit') AS resubmits,
        coalesce(sum(gap) FILTER (gap <= 1800000000), 0) / 1000000 AS seconds
    FROM timed
    GROUP BY ALL
)
SELECT
    student_id,
    right_submits / submits AS accuracy,
    resubmits / (submits + resubmits) AS resubmit_share,
    seconds / submits AS seconds_per_answer
FROM students
WHERE submits > 0
