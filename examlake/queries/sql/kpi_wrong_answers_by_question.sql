-- with: question_summary
SELECT question_id, sum(wrong_answers)::BIGINT AS wrong_answers FROM question_summary GROUP BY ALL
