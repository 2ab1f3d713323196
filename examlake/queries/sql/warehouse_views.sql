-- with: events_fact_merge
WITH stages (stage) AS (VALUES ('before'), ('after')),
names (view_name) AS (VALUES ('session_summary'), ('completed_sessions'), ('question_summary'), ('test_summary')),
view_rows AS (
    SELECT
        stage,
        view_name,
        count(*) FILTER (event_type = 'page_view') AS page_views,
        count(*) FILTER (event_type IN ('answer_submit', 'answer_resubmit')) AS answers,
        count(*) FILTER (event_type = 'answer_resubmit') AS resubmits,
        count(*) FILTER (event_type = 'answer_submit' AND is_correct_answer) AS correct,
        count(*) FILTER (event_type = 'answer_submit' AND NOT is_correct_answer) AS wrong,
        min(event_time) FILTER (event_type = 'session_start') AS started,
        max(event_time) FILTER (event_type = 'session_end' AND view_name LIKE '%session%') AS ended,
        max(event_time) AS last_seen
    FROM events_fact_merge, stages, names
    WHERE (stage = 'after' OR origin = 'stored') AND (view_name <> 'question_summary' OR question_id IS NOT NULL)
    GROUP BY
        stage, view_name,
        if(view_name LIKE '%session%', session_id, test_id), if(view_name = 'question_summary', question_id, NULL)
    HAVING view_name <> 'completed_sessions' OR (started IS NOT NULL AND ended IS NOT NULL)
)
SELECT
    stage,
    view_name,
    count(page_views) AS row_count,
    coalesce(sum(page_views), 0)::BIGINT AS total_page_views,
    coalesce(sum(answers), 0)::BIGINT AS total_answers,
    coalesce(sum(resubmits), 0)::BIGINT AS total_resubmits,
    coalesce(sum(correct), 0)::BIGINT AS correct_answers,
    coalesce(sum(wrong), 0)::BIGINT AS wrong_answers,
    max(coalesce(ended, last_seen)) AS last_time
FROM stages CROSS JOIN names LEFT JOIN view_rows USING (stage, view_name)
GROUP BY ALL
