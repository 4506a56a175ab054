SELECT icao24, event_timestamp, latitude, longitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate,
    on_ground
FROM cleaned
ORDER BY event_timestamp DESC NULLS LAST, icao24, event_time DESC NULLS LAST
LIMIT 20
