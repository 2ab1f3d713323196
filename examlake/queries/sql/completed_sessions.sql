-- with: session_summary
SELECT
    *,
    (epoch_us(session_start_time) - epoch_us(session_end_time)) // 1000000 AS duration,
    (epoch_us(session_end_time) - epoch_us(session_start_time)) // 1000000 AS duration_seconds
FROM session_summary
WHERE duration IS NOT NULL
