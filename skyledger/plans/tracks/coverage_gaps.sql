SELECT
    icao24,
    previous.event_timestamp AS lost_at,
    event_timestamp AS regained_at,
    seconds AS gap_seconds,
    previous.latitude AS latitude,
    previous.longitude AS longitude,
    previous.baro_altitude AS baro_altitude
FROM steps
WHERE among = 'all' AND NOT previous.on_ground AND seconds > 300
