SELECT
    icao24,
    CAST(event_timestamp AS DATE) AS event_date,
    count(*) AS observations,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    coalesce(sum(seconds) FILTER (flown), 0)::BIGINT AS airborne_seconds,
    coalesce(sum(km) FILTER (flown), 0) AS distance_km
FROM (SELECT *, NOT on_ground AND NOT previous.on_ground AND seconds <= 900 AS flown FROM steps WHERE among = 'all')
GROUP BY ALL
