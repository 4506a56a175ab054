SELECT icao24, session_start, max(event_timestamp) AS session_end, count(*) AS observations
FROM (
    SELECT *, max(event_timestamp) FILTER (previous IS NULL OR seconds > 900) OVER so_far AS session_start
    FROM steps
    WHERE among = 'all'
    WINDOW so_far AS (PARTITION BY icao24 ORDER BY event_time)
)
GROUP BY ALL
