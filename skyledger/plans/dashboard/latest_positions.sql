SELECT icao24, event_timestamp, latitude, longitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate,
    on_ground, callsign, origin_country
FROM newest
