WITH RECURSIVE moves AS (
    SELECT [from_lat_cell, from_lon_cell] AS source, [to_lat_cell, to_lon_cell] AS target
    FROM completed_trips
    WHERE source <> target
),
places AS (SELECT source AS place FROM moves UNION SELECT target FROM moves),
reached(place, hops) AS (
    SELECT * FROM (SELECT source, 0 FROM moves GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION
    SELECT target, hops + 1 FROM reached JOIN moves ON source = place WHERE hops < (SELECT count(*) FROM places)
)
SELECT place[1] AS lat_cell, place[2] AS lon_cell, min(hops) AS hops
FROM places LEFT JOIN reached USING (place)
GROUP BY ALL
