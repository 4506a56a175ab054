SELECT
    floor(latitude)::INTEGER AS lat_cell,
    floor(longitude)::INTEGER AS lon_cell,
    CASE WHEN isfinite(baro_altitude) THEN floor(baro_altitude / 1000)::BIGINT END AS altitude_band,
    count(*) AS observations,
    count(DISTINCT icao24) AS aircraft,
    avg(velocity) FILTER (isfinite(velocity)) AS avg_velocity
FROM track_points
WHERE NOT on_ground
GROUP BY ALL
