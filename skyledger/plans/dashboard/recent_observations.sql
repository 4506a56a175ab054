SELECT icao24, callsign, origin_country, event_timestamp, latitude, longitude, baro_altitude, velocity
FROM cleaned
ORDER BY event_timestamp DESC NULLS LAST, icao24, event_time DESC NULLS LAST
LIMIT 20
