WITH ticks AS (
    SELECT *, (tick - previous.event_time) / seconds AS fraction, longitude - previous.longitude AS eastward
    FROM (
        SELECT *, unnest(range(floor(previous.event_time / 60)::BIGINT * 60 + 60, event_time, 60)) AS tick
        FROM steps
        WHERE among = 'all' AND seconds <= 300
    )
)
SELECT
    icao24,
    event_timestamp AS grid_time,
    latitude,
    longitude,
    CASE WHEN isfinite(baro_altitude) THEN baro_altitude END AS baro_altitude,
    false AS interpolated
FROM track_points
WHERE event_time % 60 = 0
UNION ALL
SELECT
    icao24,
    make_timestamp(tick * 1000000),
    previous.latitude + (latitude - previous.latitude) * fraction,
    CASE WHEN abs(eastward) > 180
         THEN (previous.longitude + (eastward - 360.0 * sign(eastward)) * fraction + 540) % 360 - 180
         ELSE previous.longitude + eastward * fraction END,
    CASE WHEN isfinite(baro_altitude) AND isfinite(previous.baro_altitude)
         THEN previous.baro_altitude + (baro_altitude - previous.baro_altitude) * fraction END,
    true
FROM ticks
