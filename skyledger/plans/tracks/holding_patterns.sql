WITH turns AS (
    SELECT *, (true_track - previous.true_track + 540) % 360 - 180 AS turn
    FROM (
        SELECT *, lag(struct_pack(event_time, event_timestamp, latitude, longitude, true_track))
            OVER (PARTITION BY icao24 ORDER BY event_time) AS previous
        FROM track_points
        WHERE NOT on_ground AND true_track BETWEEN 0 AND 360
    )
),
directed AS (
    SELECT *, CASE WHEN event_time - previous.event_time <= 150 AND abs(turn) >= 20 THEN sign(turn) ELSE 0 END AS way
    FROM turns
),
spells AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY event_time)
        - row_number() OVER (PARTITION BY icao24, way ORDER BY event_time) AS spell
    FROM directed
)
SELECT
    icao24,
    min(previous.event_timestamp) AS start_time,
    max(event_timestamp) AS end_time,
    arg_min(previous.latitude, event_time) AS latitude,
    arg_min(previous.longitude, event_time) AS longitude,
    sum(turn) AS turn_degrees
FROM spells
WHERE way <> 0
GROUP BY icao24, way, spell
HAVING abs(sum(turn)) >= 360
