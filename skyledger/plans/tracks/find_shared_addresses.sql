WITH placed AS (
    SELECT
        icao24,
        CASE WHEN time_position BETWEEN event_time - 900 AND event_time THEN time_position ELSE event_time END AS fix_time,
        6371 * cos(radians(latitude)) * cos(radians(longitude)) AS x,
        6371 * cos(radians(latitude)) * sin(radians(longitude)) AS y,
        6371 * sin(radians(latitude)) AS z
    FROM timed_reports
),
extents AS (
    SELECT icao24, sqrt(pow(max(x) - min(x), 2) + pow(max(y) - min(y), 2) + pow(max(z) - min(z), 2)) AS km
    FROM placed
    GROUP BY icao24, floor(fix_time / 300)
)
SELECT icao24, count(*) AS moments, count(*) FILTER (km > 300 * 0.4 + 2) AS torn_moments
FROM extents
GROUP BY icao24
HAVING torn_moments >= 8 AND torn_moments >= 0.02 * moments
