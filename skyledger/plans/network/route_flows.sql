SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell,
    count(*) AS trips, count(DISTINCT icao24) AS aircraft, avg(seconds) AS avg_seconds
FROM completed_trips
GROUP BY ALL
