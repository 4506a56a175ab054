WITH
runs(run_number, since, until) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-10-29'), (2, '2024-10-29', 'infinity'), (3, NULL, NULL)
),
first_sightings AS (
    SELECT min(polled_at) AS polled_at
    FROM dated_polled_events
    WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY icao24, event_time
),
arrivals AS (
    SELECT 'poll' AS kind, make_timestamp(epoch_us(polled_at)) AS polled_at FROM poll_responses
    UNION ALL SELECT 'event', polled_at FROM dated_polled_events
    UNION ALL SELECT 'key', polled_at FROM first_sightings
),
totals AS (
    SELECT
        run_number,
        count(*) FILTER (kind = 'poll') AS polls,
        count(*) FILTER (kind = 'event') AS events,
        count(*) FILTER (kind = 'key') AS keys
    FROM runs LEFT JOIN arrivals ON polled_at >= since AND polled_at < until
    GROUP BY run_number
)
SELECT
    run_number,
    unnest(['publish', 'land', 'raw', 'observations', 'positions']) AS stage,
    unnest([polls, events, events, events, keys]) AS rows_read,
    unnest([events, events, events, keys, keys]) AS rows_written
FROM totals
