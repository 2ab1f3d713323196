-- with: split_sessions_at_expiry
WITH hourly AS (
    SELECT *, unnest(generate_series(date_trunc('hour', visit_start), visit_end, INTERVAL 1 HOUR)) AS hour_start
    FROM split_sessions_at_expiry
),
instants AS (SELECT DISTINCT hour_start, greatest(visit_start, hour_start) AS instant FROM hourly),
loads AS (
    SELECT hour_start, instant, count(*) AS visits, count(*) FILTER (instant BETWEEN visit_start AND visit_end) AS open
    FROM instants
    JOIN hourly USING (hour_start)
    GROUP BY hour_start, instant
)
SELECT hour_start, visits, open AS peak_sessions, instant AS peak_time
FROM loads
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY open DESC, instant) = 1
