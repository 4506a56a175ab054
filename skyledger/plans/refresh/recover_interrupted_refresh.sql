SELECT
    icao24,
    sum(lines)::BIGINT AS raw_rows,
    count(*) FILTER (observed) AS observations,
    count(*) FILTER (observed) AS positions,
    least(count(*) FILTER (observed), 1) AS aircraft_rows
FROM (
    SELECT
        icao24,
        event_time,
        count(*) AS lines,
        bool_or(icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS observed
    FROM decoded
    WHERE origin = 'landing'
    GROUP BY ALL
)
GROUP BY ALL
