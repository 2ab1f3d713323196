-- with: mark_sheet
WITH items AS (
    SELECT test_id, count(*) AS questions, sum(p * (1 - p)) AS item_variances
    FROM (SELECT test_id, question_id, avg(mark) AS p FROM mark_sheet GROUP BY ALL)
    GROUP BY ALL
),
totals AS (
    SELECT test_id, count(*) AS takers, avg(total) AS mean_total, var_pop(total) AS total_variance
    FROM (SELECT DISTINCT test_id, student_id, total FROM mark_sheet)
    GROUP BY ALL
),
rated AS (
    SELECT *, questions / nullif(questions - 1, 0) * (1 - item_variances / nullif(total_variance, 0)) AS kr20
    FROM totals
    JOIN items USING (test_id)
)
SELECT
    test_id, takers, questions, mean_total, total_variance,
    CASE WHEN abs(kr20) <= 1e-9 THEN 0 ELSE kr20 END AS reliability
FROM rated
