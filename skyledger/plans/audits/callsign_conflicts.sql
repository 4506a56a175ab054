WITH conflicts AS (
    SELECT upper(trim(callsign, ' ')) AS name, date_trunc('minute', event_timestamp) AS clock, list(DISTINCT icao24) AS users
    FROM timed_reports
    WHERE trim(callsign, ' ') <> ''
    GROUP BY ALL
    HAVING count(DISTINCT icao24) > 1
)
SELECT
    name AS callsign,
    CAST(clock AS DATE) AS event_date,
    count(*) AS conflict_minutes,
    len(list_distinct(flatten(list(users)))) AS aircraft,
    min(clock) AS first_minute,
    max(clock) AS last_minute
FROM conflicts
GROUP BY ALL
