-- with: answer_copying_pairs
WITH RECURSIVE links AS (
    SELECT test_id, student_a AS source, student_b AS target FROM answer_copying_pairs
    UNION ALL
    SELECT test_id, student_b, student_a FROM answer_copying_pairs
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.test_id, reach.source, links.target
    FROM reach JOIN links ON links.test_id = reach.test_id AND links.source = reach.target
)
SELECT
    test_id,
    source AS student_id,
    min(target) AS group_id,
    count(*) AS group_size,
    count(links.target) AS direct_links
FROM reach
LEFT JOIN links USING (test_id, source, target)
GROUP BY ALL
