SELECT
    date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS landed_hour,
    count(*) AS total_rows,
    count(*) FILTER (icao24 IS NULL) AS null_icao24,
    count(*) FILTER (event_time IS NULL) AS null_event_time,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS null_position,
    count(*) FILTER (abs(latitude) > 90) AS invalid_latitude,
    count(*) FILTER (abs(longitude) > 180) AS invalid_longitude,
    count(*) FILTER (icao24 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180) AS accepted_rows
FROM raw_events
GROUP BY ALL
