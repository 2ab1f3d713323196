-- with: session_summary
SELECT hour(session_start_time)::INTEGER AS hour_of_day, count(*) AS sessions
FROM session_summary
WHERE session_start_time IS NOT NULL
GROUP BY ALL
