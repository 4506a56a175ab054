WITH coded AS (
    SELECT *, coalesce(squawk = lag(squawk) OVER w AND event_time - lag(event_time) OVER w <= 900, false) AS continues
    FROM track_points
    WHERE squawk IS NOT NULL
    WINDOW w AS (PARTITION BY icao24 ORDER BY event_time)
)
SELECT
    icao24,
    start_time,
    max(event_timestamp) AS end_time,
    squawk,
    count(*) AS points,
    first(latitude ORDER BY event_time) AS latitude,
    first(longitude ORDER BY event_time) AS longitude,
    first(callsign ORDER BY event_time) AS callsign
FROM (
    SELECT *, max(event_timestamp) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY event_time) AS start_time
    FROM coded
)
WHERE squawk IN ('7500', '7600', '7700')
GROUP BY icao24, start_time, squawk
