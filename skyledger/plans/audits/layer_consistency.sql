WITH observed AS (
    SELECT DISTINCT icao24, event_timestamp FROM stored_observations WHERE icao24 IS NOT NULL AND event_timestamp IS NOT NULL
),
positioned AS (
    SELECT DISTINCT icao24, event_timestamp FROM stored_positions WHERE icao24 IS NOT NULL AND event_timestamp IS NOT NULL
),
ambiguous AS (
    SELECT icao24, event_timestamp
    FROM (
        SELECT icao24, event_timestamp, latitude, longitude FROM stored_observations
        UNION
        SELECT icao24, event_timestamp, latitude, longitude FROM stored_positions
    )
    GROUP BY ALL
    HAVING count(*) > 1
),
counted AS (
    SELECT CAST(make_timestamp(epoch_us(event_timestamp)) AS DATE) AS event_date, origin_country, count(*) AS total
    FROM stored_observations
    GROUP BY ALL
),
stated AS (SELECT event_date, origin_country, sum(total_observations) AS total FROM stored_metrics GROUP BY ALL)
SELECT 'observation_without_position' AS "check", count(*) AS failed_records FROM (FROM observed EXCEPT FROM positioned)
UNION ALL
SELECT 'position_without_observation', count(*) FROM (FROM positioned EXCEPT FROM observed)
UNION ALL
SELECT 'coordinates_differ', count(*) FROM (FROM ambiguous INTERSECT FROM observed INTERSECT FROM positioned)
UNION ALL
SELECT 'position_without_aircraft', count(*) FROM positioned ANTI JOIN stored_aircraft USING (icao24)
UNION ALL
SELECT 'metric_total_differs', count(*) FROM (FROM counted EXCEPT FROM stated)
