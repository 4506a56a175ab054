SELECT make_timestamp(tick * 1000000) AS replay_time, icao24, event_timestamp, callsign, latitude, longitude, baro_altitude,
    on_ground
FROM (SELECT *, ceil(event_time / 900)::BIGINT * 900 AS tick FROM track_points)
WHERE tick - event_time < 300
QUALIFY event_time = max(event_time) OVER (PARTITION BY tick, icao24)
