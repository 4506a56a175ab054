SELECT
    event_date,
    count(*) AS total_observations,
    count(*) FILTER (NOT is_expired) AS live_observations,
    count(*) FILTER (NOT is_expired) AS live_positions,
    count(*) FILTER (is_expired) AS archived_observations
FROM (
    SELECT *, coalesce(event_date < DATE '2024-10-27', false) AS is_expired
    FROM (
        SELECT icao24, event_time, CAST(event_timestamp AS DATE) AS event_date, min(landed_at) AS first_landed_at
        FROM valid_reports
        GROUP BY ALL
    )
)
WHERE NOT is_expired OR first_landed_at < TIMESTAMP '2024-10-29'
GROUP BY ALL
