SELECT
    coalesce(n.icao24, s.icao24) AS icao24,
    CASE WHEN n.icao24 IS NULL THEN s.callsign ELSE n.callsign END AS callsign,
    CASE WHEN n.icao24 IS NULL THEN s.origin_country ELSE n.origin_country END AS origin_country,
    CASE
        WHEN s.icao24 IS NULL THEN 'inserted'
        WHEN n.icao24 IS NULL THEN 'unchanged'
        WHEN n.callsign IS DISTINCT FROM s.callsign OR n.origin_country IS DISTINCT FROM s.origin_country THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM (SELECT * FROM newest WHERE event_timestamp IS NOT NULL) AS n
FULL JOIN kept_aircraft AS s ON n.icao24 = s.icao24
