SELECT
    icao24,
    event_timestamp,
    previous.event_timestamp AS previous_timestamp,
    km AS distance_km,
    km * 1000 / seconds AS implied_speed
FROM steps
WHERE among = 'all' AND km * 1000 / seconds > 400
