SELECT
    icao24,
    event_timestamp,
    CASE WHEN on_ground THEN 'landing' ELSE 'takeoff' END AS movement,
    CASE WHEN on_ground THEN latitude ELSE previous.latitude END AS latitude,
    CASE WHEN on_ground THEN longitude ELSE previous.longitude END AS longitude
FROM steps
WHERE among = 'flagged' AND on_ground <> previous.on_ground AND seconds <= 900
