SELECT origin_country, count(DISTINCT icao24) AS active_aircraft
FROM cleaned
WHERE origin_country IS NOT NULL
GROUP BY ALL
ORDER BY active_aircraft DESC, origin_country
LIMIT 10
