SELECT
    make_timestamp((slot - back) * 300000000) AS window_start,
    make_timestamp((slot - back + 3) * 300000000) AS window_end,
    count(*) AS observations,
    count(DISTINCT icao24) AS active_aircraft
FROM (SELECT icao24, floor(event_time / 300)::BIGINT AS slot, unnest([0, 1, 2]) AS back FROM track_points)
GROUP BY ALL
