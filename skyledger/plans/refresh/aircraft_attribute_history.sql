WITH marked AS (
    SELECT
        *,
        row_number() OVER in_order = 1
            OR callsign IS DISTINCT FROM lag(callsign) OVER in_order
            OR origin_country IS DISTINCT FROM lag(origin_country) OVER in_order AS starts
    FROM track_points
    WINDOW in_order AS (PARTITION BY icao24 ORDER BY event_time)
),
versioned AS (
    SELECT *, max(event_timestamp) FILTER (starts) OVER (PARTITION BY icao24 ORDER BY event_time) AS valid_from FROM marked
)
SELECT
    icao24,
    valid_from,
    lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to,
    callsign,
    origin_country,
    count(*) AS observations
FROM versioned
GROUP BY icao24, valid_from, callsign, origin_country
