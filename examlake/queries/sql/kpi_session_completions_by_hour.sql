-- with: completed_sessions
SELECT hour(session_end_time)::INTEGER AS hour_of_day, count(*) AS sessions FROM completed_sessions GROUP BY ALL
