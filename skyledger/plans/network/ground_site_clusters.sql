WITH RECURSIVE visits AS (
    SELECT icao24, floor(latitude * 128)::INTEGER AS lat_cell, floor(longitude * 128)::INTEGER AS lon_cell
    FROM track_points
    WHERE on_ground
),
cells AS (SELECT lat_cell, lon_cell, count(*) AS observations FROM visits GROUP BY ALL),
linked(lat_cell, lon_cell, origin) AS (
    SELECT lat_cell, lon_cell, [lat_cell, lon_cell] FROM cells
    UNION
    SELECT c.lat_cell, c.lon_cell, origin
    FROM linked AS l
    JOIN cells AS c ON c.lat_cell BETWEEN l.lat_cell - 1 AND l.lat_cell + 1 AND abs(c.lon_cell - l.lon_cell) <= 1
),
labelled AS (SELECT lat_cell, lon_cell, min(origin) AS site FROM linked GROUP BY ALL),
sites AS (
    SELECT site, count(DISTINCT [lat_cell, lon_cell]) AS site_cells, count(DISTINCT icao24) AS site_aircraft
    FROM visits JOIN labelled USING (lat_cell, lon_cell)
    GROUP BY site
)
SELECT lat_cell, lon_cell, observations, site[1] AS site_lat_cell, site[2] AS site_lon_cell, site_cells, site_aircraft
FROM cells JOIN labelled USING (lat_cell, lon_cell) JOIN sites USING (site)
