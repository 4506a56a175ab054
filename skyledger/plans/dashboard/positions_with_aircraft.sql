SELECT icao24, event_timestamp, latitude, longitude, baro_altitude, geo_altitude, velocity, true_track, vertical_rate,
    on_ground, dimension.callsign, dimension.origin_country
FROM cleaned JOIN (SELECT icao24, callsign, origin_country FROM newest) AS dimension USING (icao24)
