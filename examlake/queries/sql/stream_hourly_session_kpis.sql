-- with: session_summary, completed_sessions
WITH marks AS (
    SELECT session_start_time AS marked, true AS is_start FROM session_summary WHERE marked IS NOT NULL
    UNION ALL
    SELECT session_end_time, false FROM completed_sessions
)
SELECT
    date_trunc('hour', marked) AS hour_start,
    count(*) FILTER (is_start) AS sessions_started,
    count(*) FILTER (NOT is_start) AS sessions_completed
FROM marks
GROUP BY ALL
