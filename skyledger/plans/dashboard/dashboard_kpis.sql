SELECT
    count(*) AS total_observations,
    count(DISTINCT icao24) AS active_aircraft,
    count(DISTINCT origin_country) AS countries_represented,
    coalesce(round(TRY_CAST(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(velocity)) AS avg_velocity,
    coalesce(round(TRY_CAST(avg(baro_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(baro_altitude)) AS avg_altitude
FROM cleaned
