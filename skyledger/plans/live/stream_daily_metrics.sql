WITH best AS (
    SELECT * FROM decoded
    WHERE origin = 'topic' AND icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (
        PARTITION BY icao24, event_time
        ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST,
            time_position DESC NULLS LAST, longitude DESC NULLS LAST, latitude DESC NULLS LAST,
            baro_altitude DESC NULLS LAST, on_ground DESC NULLS LAST, velocity DESC NULLS LAST,
            true_track DESC NULLS LAST, vertical_rate DESC NULLS LAST, geo_altitude DESC NULLS LAST
    ) = 1
)
SELECT
    CASE WHEN event_time BETWEEN -62135596800 AND 253402300799
         THEN CAST(make_timestamp(event_time * 1000000) AS DATE) END AS event_date,
    trim(origin_country, ' ') AS origin_country,
    count(*) AS total_observations,
    count(DISTINCT icao24) AS active_aircraft,
    coalesce(round(TRY_CAST(avg(baro_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(baro_altitude)) AS avg_baro_altitude,
    coalesce(round(TRY_CAST(avg(geo_altitude)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(geo_altitude)) AS avg_geo_altitude,
    coalesce(round(TRY_CAST(avg(velocity)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, avg(velocity)) AS avg_velocity
FROM best
GROUP BY ALL
