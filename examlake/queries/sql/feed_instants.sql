-- with: feed_objects
-- Every valid time text in the feed, with its instant.
WITH texts AS (
    SELECT doc ->> 'client_ts' AS sent FROM feed_objects
    UNION
    SELECT doc ->> 'session_start_time' FROM feed_objects
),
parts AS (
    SELECT
        sent,
        regexp_extract(
            regexp_replace(sent, '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)', '\1-\2-\3T\4:\5:\6'),
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'hours', 'minutes', 'seconds', 'fraction', 'sign', 'zone_hours', 'zone_minutes']
        ) AS p
    FROM texts
),
numbers AS (
    SELECT
        sent,
        try_cast(p.day AS DATE) AS day,
        ('0' || p.hours)::BIGINT * 3600 + ('0' || p.minutes)::BIGINT * 60 + ('0' || p.seconds)::BIGINT AS clock,
        rpad(p.fraction, 6, '0')::BIGINT AS fraction,
        (p.sign || '1')::BIGINT * (('0' || p.zone_hours)::BIGINT * 3600 + ('0' || p.zone_minutes)::BIGINT * 60) AS shift
    FROM parts
)
SELECT sent, (day::TIMESTAMP + to_microseconds((clock - shift) * 1000000 + fraction))::TIMESTAMPTZ AS instant
FROM numbers
WHERE year(day) > 0 AND abs(shift) <= 18 * 3600
