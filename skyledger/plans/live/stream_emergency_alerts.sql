SELECT DISTINCT
    r.icao24,
    r.squawk,
    date_trunc('hour', r.event_timestamp) AS alert_hour,
    s.icao24 IS NOT NULL AS known_aircraft,
    s.callsign,
    s.origin_country
FROM timed_reports AS r
LEFT JOIN kept_aircraft AS s ON s.icao24 = r.icao24
WHERE r.squawk IN ('7500', '7600', '7700')
