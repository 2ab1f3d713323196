-- with: listed_questions
SELECT
    subject,
    row_number()
        OVER (PARTITION BY subject ORDER BY mistakes / attempts DESC, attempts DESC, test_id, question_id)::INTEGER
        AS place,
    test_id, question_id, question_text, difficulty_tag,
    attempts AS counted_attempts,
    mistakes AS wrong_answers,
    mistakes / attempts AS wrong_answer_rate
FROM listed_questions
WHERE attempts >= 10
QUALIFY place <= 10
