SELECT
    * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
    concat_ws(
        ',',
        CASE WHEN icao24 IS NULL THEN 'null_icao24' END,
        CASE WHEN latitude IS NULL THEN 'null_latitude' WHEN abs(latitude) > 90 THEN 'invalid_latitude' END,
        CASE WHEN longitude IS NULL THEN 'null_longitude' WHEN abs(longitude) > 180 THEN 'invalid_longitude' END
    ) AS reasons
FROM raw_events
WHERE reasons <> ''
