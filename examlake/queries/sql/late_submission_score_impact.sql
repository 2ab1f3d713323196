WITH starts AS (
    SELECT session_id, min(event_time) AS began
    FROM exam_events
    WHERE event_type = 'session_start' AND session_id <> ''
    GROUP BY ALL
),
answers AS (
    SELECT
        test_id, student_id, question_id, event_time,
        coalesce(is_correct_answer, false) AS correct,
        coalesce(event_time > began + INTERVAL 30 MINUTE, false) AS late
    FROM exam_events
    LEFT JOIN starts USING (session_id)
    WHERE event_type IN ('answer_submit', 'answer_resubmit') AND event_time IS NOT NULL
        AND test_id <> '' AND student_id <> '' AND question_id <> ''
),
marks AS (
    SELECT
        test_id, student_id, question_id,
        bool_or(late) AS any_late,
        last(correct ORDER BY event_time, correct) AS with_late,
        last(correct ORDER BY event_time, correct) FILTER (NOT late) AS on_time
    FROM answers
    GROUP BY test_id, student_id, question_id
)
SELECT
    test_id,
    student_id,
    count(*) FILTER (any_late) AS late_questions,
    count(*) FILTER (with_late) AS correct_with_late,
    count(*) FILTER (on_time) AS correct_on_time,
    correct_with_late - correct_on_time AS points_gained
FROM marks
GROUP BY test_id, student_id
HAVING late_questions > 0
