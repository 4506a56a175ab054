SELECT icao24, callsign, origin_country FROM newest ORDER BY icao24 LIMIT 20
