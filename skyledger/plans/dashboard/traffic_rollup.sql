SELECT
    ['day_country', 'day', 'country', 'all'][grouping(event_date, origin_country) + 1] AS level,
    event_date,
    origin_country,
    count(*) AS total_observations,
    count(DISTINCT icao24) AS active_aircraft,
    avg(velocity) FILTER (isfinite(velocity)) AS avg_velocity,
    avg(baro_altitude) FILTER (isfinite(baro_altitude)) AS avg_altitude
FROM (SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM cleaned)
GROUP BY CUBE (event_date, origin_country)
HAVING count(*) > 0
