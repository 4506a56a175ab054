SELECT
    event_date,
    count(*) FILTER (first_landed_at < TIMESTAMP '2024-10-29') AS observations_before,
    count(*) AS observations_after,
    count(*) AS positions_after
FROM (
    SELECT icao24, event_time, CAST(event_timestamp AS DATE) AS event_date, min(landed_at) AS first_landed_at
    FROM valid_reports
    GROUP BY ALL
)
GROUP BY ALL
