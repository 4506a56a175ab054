WITH active AS (
    SELECT *, min(active_date) OVER (PARTITION BY icao24) AS first_date
    FROM (SELECT DISTINCT icao24, CAST(event_timestamp AS DATE) AS active_date FROM timed_reports)
)
SELECT
    event_date,
    count(*) FILTER (active_date = event_date) AS active_aircraft,
    count(DISTINCT icao24) AS active_7_days,
    count(*) FILTER (first_date = event_date) AS new_aircraft,
    count(*) FILTER (active_date >= event_date - 1)
        - count(DISTINCT icao24) FILTER (active_date >= event_date - 1) AS returning_aircraft
FROM (SELECT DISTINCT active_date AS event_date FROM active)
JOIN active ON active_date BETWEEN event_date - 6 AND event_date
GROUP BY event_date
