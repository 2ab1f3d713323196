-- with: final_marks
-- Every taker's mark on every question of the test, answered or not, with the taker's total.
SELECT
    test_id, student_id, question_id,
    coalesce(m.mark, 0) AS mark,
    sum(coalesce(m.mark, 0)) OVER (PARTITION BY test_id, student_id) AS total
FROM (SELECT DISTINCT test_id, student_id FROM final_marks)
JOIN (SELECT DISTINCT test_id, question_id FROM final_marks) USING (test_id)
LEFT JOIN final_marks AS m USING (test_id, student_id, question_id)
