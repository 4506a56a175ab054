WITH merged AS (
    SELECT icao24, event_time, origin_country, baro_altitude, geo_altitude, velocity, false AS is_new
    FROM stored_observations
    UNION ALL
    SELECT icao24, event_time, origin_country, baro_altitude, geo_altitude, velocity, true
    FROM cleaned AS c
    WHERE NOT EXISTS (
        SELECT 1 FROM stored_observations AS s WHERE s.icao24 = c.icao24 AND s.event_time IS NOT DISTINCT FROM c.event_time
    )
),
dated AS (
    SELECT
        *,
        CASE WHEN event_time BETWEEN -62135596800 AND 253402300799
             THEN CAST(make_timestamp(event_time * 1000000) AS DATE) END AS event_date
    FROM merged
),
touched AS (SELECT DISTINCT event_date AS touched_date FROM dated WHERE is_new)
SELECT * FROM stored_metrics ANTI JOIN touched ON event_date IS NOT DISTINCT FROM touched_date
UNION ALL
SELECT
    event_date,
    origin_country,
    count(*) AS total_observations,
    count(DISTINCT icao24) AS active_aircraft,
    coalesce(round(TRY_CAST(avg(baro_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(baro_altitude)) AS avg_baro_altitude,
    coalesce(round(TRY_CAST(avg(geo_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(geo_altitude)) AS avg_geo_altitude,
    coalesce(round(TRY_CAST(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(velocity)) AS avg_velocity
FROM dated SEMI JOIN touched ON event_date IS NOT DISTINCT FROM touched_date
GROUP BY ALL
