-- with: events_fact_merge
WITH sessions AS (
    SELECT
        min(event_time) FILTER (event_type = 'session_start') AS started,
        max(event_time) FILTER (event_type = 'session_end') AS ended
    FROM events_fact_merge
    GROUP BY session_id
)
SELECT 'session_starts_by_hour' AS kpi, strftime(started, '%H') AS bucket, count(*) AS total
FROM sessions WHERE started IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'session_completions_by_hour', strftime(ended, '%H'), count(*)
FROM sessions WHERE started IS NOT NULL AND ended IS NOT NULL GROUP BY ALL
UNION ALL
SELECT
    'wrong_answers_by_question', question_id, count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer)
FROM events_fact_merge WHERE question_id IS NOT NULL GROUP BY ALL
