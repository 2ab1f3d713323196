-- with: student_test_scores
SELECT
    test_id, student_id, questions_correct,
    count(*) OVER (PARTITION BY test_id) AS takers,
    rank() OVER (PARTITION BY test_id ORDER BY questions_correct DESC) AS rank_in_test,
    100 * (
        rank() OVER (PARTITION BY test_id ORDER BY questions_correct) - 1
        + count(*) OVER (PARTITION BY test_id, questions_correct) / 2
    ) / takers AS percentile_in_test
FROM student_test_scores
