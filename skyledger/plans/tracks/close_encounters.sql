WITH airborne AS (SELECT * FROM track_points WHERE NOT on_ground AND isfinite(baro_altitude))
SELECT
    a.event_timestamp,
    a.icao24 AS icao24_a,
    b.icao24 AS icao24_b,
    2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    ))) AS distance_km,
    abs(a.baro_altitude - b.baro_altitude) AS altitude_gap
FROM airborne AS a
JOIN airborne AS b ON a.event_time = b.event_time AND a.icao24 < b.icao24
WHERE distance_km < 5 AND altitude_gap < 300
