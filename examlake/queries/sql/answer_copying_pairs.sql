WITH wrong AS (
    SELECT DISTINCT test_id, question_id, answer, student_id, event_time
    FROM exam_events
    WHERE event_type = 'answer_submit' AND NOT is_correct_answer
        AND test_id <> '' AND question_id <> '' AND answer <> '' AND student_id <> ''
)
SELECT
    test_id,
    a.student_id AS student_a,
    b.student_id AS student_b,
    count(DISTINCT question_id) AS shared_questions,
    min(least(a.event_time, b.event_time)) AS first_time,
    max(greatest(a.event_time, b.event_time)) AS last_time
FROM wrong AS a
JOIN wrong AS b USING (test_id, question_id, answer)
WHERE a.student_id < b.student_id AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 30000000
GROUP BY ALL
HAVING shared_questions >= 4
