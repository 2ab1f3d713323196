-- with: mark_sheet
SELECT
    test_id,
    question_id,
    count(*) AS takers,
    avg(mark) AS share_correct,
    CASE
        WHEN count(DISTINCT mark) = 1 OR count(DISTINCT total - mark) = 1 THEN NULL
        WHEN abs(corr(mark, total - mark)) <= 1e-9 THEN 0
        ELSE corr(mark, total - mark)
    END AS discrimination
FROM mark_sheet
GROUP BY test_id, question_id
