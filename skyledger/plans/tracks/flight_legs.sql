WITH airborne AS (
    SELECT *, coalesce(NOT previous.on_ground AND seconds <= 900, false) AS continues
    FROM steps
    WHERE among = 'flagged' AND NOT on_ground
)
SELECT
    icao24,
    start_time,
    max(event_timestamp) AS end_time,
    arg_min(latitude, event_time) AS start_latitude,
    arg_min(longitude, event_time) AS start_longitude,
    arg_max(latitude, event_time) AS end_latitude,
    arg_max(longitude, event_time) AS end_longitude,
    count(*) AS points,
    arg_min(callsign, event_time) FILTER (callsign <> '') AS callsign,
    max(baro_altitude) FILTER (isfinite(baro_altitude)) AS max_baro_altitude,
    coalesce(sum(km) FILTER (continues), 0) AS distance_km
FROM (
    SELECT *, max(event_timestamp) FILTER (NOT continues) OVER (PARTITION BY icao24 ORDER BY event_time) AS start_time
    FROM airborne
)
GROUP BY icao24, start_time
