SELECT icao24, callsign, origin_country FROM newest
